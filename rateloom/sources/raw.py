"""Raw tables: one append-only Parquet table per feed, one row per loaded file.

A raw store is a folder holding ``<table>.parquet`` for each of the four raw
tables (a Parquet file or a folder of Parquet files).  Every later layer is
recomputed from these tables, so the whole history is replayable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rateloom.plans import feeds
from rateloom.session import hadoop_path

#: Columns of every raw table, in order.
RAW_COLUMNS = ("id", "market", "source_file", "ingested_at", "raw_payload")
RAW_SCHEMA = "id bigint, market string, source_file string, ingested_at timestamp, raw_payload string"


def table_path(root: str, table: str) -> str:
    """Location of raw table ``table`` in the store at ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    table: str,
    missing_ok: bool = False,
) -> DataFrame:
    """Read one raw table; with ``missing_ok`` a table that does not exist yet
    reads as empty.
    """
    try:
        # The schema is given so that a table partitioned by market reads
        # ``market`` as text whatever its values look like.
        df = spark.read.schema(RAW_SCHEMA).parquet(table_path(root, table)).select(*RAW_COLUMNS)
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], RAW_SCHEMA)
        raise
    return df


def partitioned_by_market(spark: SparkSession, root: str, table: str) -> bool | None:
    """Whether raw table ``table`` is stored partitioned by ``market``
    (``market=<value>`` folders); None when it does not exist yet."""
    fs, path = hadoop_path(spark, table_path(root, table))
    if not fs.exists(path):
        return None
    return bool(fs.globStatus(path.suffix("/market=*")))


def relation_sql(spark: SparkSession, root: str, table: str) -> str:
    """Raw table ``table`` as a relation of a SQL statement.  It lists the
    files when the statement is run.  A table that does not exist yet is empty,
    also later on in the same statement."""
    if partitioned_by_market(spark, root, table) is None:
        columns = ", ".join(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in RAW_SCHEMA.split(", "))
        return f"(SELECT {columns} WHERE false)"
    return f"parquet.`{table_path(root, table)}`"


def append_rows(
    spark: SparkSession, rows: DataFrame, root: str, table: str, partition_new: bool = False
) -> None:
    """Append raw rows to ``table``, keeping its layout: partitioned by market
    if it already is, or, for a table that does not exist yet, when
    ``partition_new``.  A partitioned table lets a load's lookup of names
    already loaded be pruned to the markets it lands, by dynamic partition
    pruning."""
    layout = partitioned_by_market(spark, root, table)
    writer = rows.select(*RAW_COLUMNS).write.mode("append")
    if layout or (layout is None and partition_new):
        writer = writer.partitionBy("market")
    writer.parquet(table_path(root, table))


def copy_new_rows(spark: SparkSession, source: str, target: str, table: str) -> None:
    """Append the rows of ``table`` in the store ``source`` to the store
    ``target``, except those whose id is there already."""
    held = read_table(spark, target, table, missing_ok=True).select("id")
    append_rows(spark, read_table(spark, source, table).join(held, "id", "left_anti"), target, table)


def read_raw(
    spark: SparkSession,
    root: str,
    source: str,
    missing_ok: bool = False,
) -> DataFrame:
    """Read the raw table of landing source ``source`` (e.g. ``'dolarapi'``);
    see :func:`read_table`."""
    return read_table(spark, root, feeds.RAW_TABLES[source], missing_ok)


def raw_scan(
    spark: SparkSession, root: str, sources: Iterable[str] | None = None
) -> DataFrame:
    """The full raw history of the given sources (all four by default), each
    row unchanged with its ``source`` in front.  Nothing is filtered, parsed
    or deduplicated; later filters on the columns reach the Parquet scans."""
    names = list(sources) if sources is not None else list(feeds.RAW_TABLES)
    frames = [
        read_raw(spark, root, s).select(
            F.lit(s).alias("source"), "market", "id", "source_file", "ingested_at", "raw_payload"
        )
        for s in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
