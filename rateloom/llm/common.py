"""What the operators of this package share: the word rule, folds of
documents, reading tables, and joins to a side that is usually small.

A word is a run of characters other than the space and U+0009 to U+000D.
Those are exactly the bytes that ``bytes.split()`` splits at, so Python code
works on UTF-8 bytes and never decodes a text just to split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateloom.session import configure, materialize

#: A word, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts per Arrow batch: a batch of long texts still fits a Python worker.
TEXTS_PER_BATCH = 1000

#: Rows up to which a computed side of a join is broadcast.
BROADCAST_ROWS = 20_000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings for jobs on whole texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def utf8(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text, F.lit("")).cast("binary")


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold``: its id's CRC-32 modulo ``folds``.
    A null id belongs to no fold."""
    crc = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def summary_side(summary: DataFrame) -> DataFrame:
    """A computed summary, ready to be joined: it is written once, and sent to
    every executor only if it has at most :data:`BROADCAST_ROWS` rows; a
    larger one is left to an ordinary shuffled join."""
    stored = materialize(summary.sparkSession, summary)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def numbered(rows: DataFrame, name: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``rows``, written once, with a number ``name``: 0, 1, 2, ... within each
    value of ``keys``, or over all rows without keys.

    Rows are numbered within the partition that holds them, then moved past
    those of the earlier partitions.  So a key with most of the rows is never
    sent to one task, and equal rows need nothing to tell them apart.
    """
    part, place = f"{name} partition", f"{name} place"
    stored = materialize(rows.sparkSession, rows.withColumns(
        {part: F.spark_partition_id(), place: F.monotonically_increasing_id()}))
    within = Window.partitionBy(part, *keys)
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = summary_side(stored.groupBy(part, *keys).agg(F.count("*").alias("n")).select(
        part, *keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift")))
    # Ids rise by one within a partition, so without keys no window is needed.
    own = F.row_number().over(within.orderBy(place)) - 1 if keys else F.col(place).bitwiseAND((1 << 33) - 1)
    same = F.lit(True)
    for column in (part, *keys):
        same = same & F.col(f"rows.{column}").eqNullSafe(F.col(f"shifts.{column}"))
    return stored.withColumn(name, own).alias("rows").join(shifts.alias("shifts"), same).select(
        *(F.col(f"rows.{c}") for c in rows.columns), (F.col(f"rows.{name}") + F.col("shift")).alias(name))
