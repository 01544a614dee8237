"""As-of join: to each row the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
    values: Sequence[str], tolerance: int | None = None, ties: Sequence[str] = (), bucket: int = 30 * DAY,
) -> DataFrame:
    """Every row of ``left`` with ``right_time`` and ``values`` of the latest row
    of ``right`` that has the same ``keys``, at or before ``left_time`` and at most
    ``tolerance`` seconds older; null if there is none.  Of rows at the same time
    the greatest by ``ties`` counts.  Null keys match null keys, null times nothing.

    Both sides are merged in order of time within each key and bucket of ``bucket``
    seconds, so the rows of a hot key are sorted by many tasks.  What the last row
    of a bucket carries into later ones comes from one row per key and bucket.
    ``right`` is read twice.
    """
    keys = list(keys)
    held = right.where(F.col(right_time).isNotNull())
    found = F.struct(F.col(right_time).alias("at"), *(F.col(t).alias(f"tie {t}") for t in ties),
                     F.struct(right_time, *values).alias("values"))
    part = F.floor(F.unix_seconds("time") / bucket).alias("part")
    rights = held.select(*keys, F.col(right_time).alias("time"), found.alias("found")).select("*", part)
    lefts = left.select(*keys, F.col(left_time).alias("time"), F.struct("*").alias("row")).select("*", part)

    both = lefts.unionByName(rights, allowMissingColumns=True)
    # At equal times the rows of ``right`` come first, the greatest one last.
    merged = Window.partitionBy(*keys, "part").orderBy("time", F.col("row").isNotNull(), "found")
    near = both.withColumn("near", F.last("found", ignorenulls=True).over(
        merged.rowsBetween(Window.unboundedPreceding, 0))).where("row is not null")

    # Each bucket of ``right`` serves those after it, up to its next one.
    by_part = Window.partitionBy(*keys).orderBy("part")
    carried = rights.groupBy(*keys, "part").agg(F.max("found").alias("carried"))
    wanted = lefts.select(*keys, "part").distinct().unionByName(carried, allowMissingColumns=True)
    wanted = wanted.groupBy(*keys, "part").agg(F.max("carried").alias("carried")).withColumn(
        "carried", F.last("carried", ignorenulls=True).over(by_part.rowsBetween(Window.unboundedPreceding, -1)))

    same = reduce(lambda a, b: a & b, (F.col(f"near.{c}").eqNullSafe(F.col(f"far.{c}")) for c in [*keys, "part"]))
    joined = near.alias("near").join(wanted.alias("far"), same, "left").select(
        "row", "near.time", F.coalesce("near", "carried").alias("match"))
    fits = F.col("match").isNotNull() & F.col("time").isNotNull()
    if tolerance is not None:
        fits = fits & (F.unix_micros("time") - F.unix_micros("match.at") <= tolerance * 1_000_000)
    return joined.select("row.*", F.when(fits, F.col("match.values")).alias("match")).select(
        *left.columns, *(F.col("match")[c].alias(c) for c in (right_time, *values)))
