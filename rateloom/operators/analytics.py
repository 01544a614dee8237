"""Dispersion statistics, band filters and ordering of marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_stats(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Per key: ``n``, ``media`` (mean) and ``sigma`` (sample standard
    deviation, divisor n - 1) of the non-null ``value``; doubles.  ``sigma`` is
    null when ``n`` is 1.  The aggregate combines partially before its
    shuffle, so it scales with the number of keys, not of rows."""
    x = F.col(value).cast("double")
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(x).alias("n"),
            F.avg(x).alias("media"),
            F.stddev_samp(x).alias("sigma"),
        )
    )


def attach_stats(
    df: DataFrame, stats: DataFrame, keys: Sequence[str], k: float = 2.0
) -> DataFrame:
    """Attach each key's ``media`` and ``sigma`` and the bounds
    ``media -/+ k * sigma`` (null when sigma is null) to its rows.

    With keys this is an equi-join on them; adaptive execution broadcasts the
    statistics when they are small.  Without keys the statistics are a single
    row, so the cross join is a broadcast of one row.
    """
    s = stats.select(*keys, "media", "sigma")
    s = s.withColumn("upper_bound", F.col("media") + F.lit(k) * F.col("sigma")).withColumn(
        "lower_bound", F.col("media") - F.lit(k) * F.col("sigma")
    )
    if keys:
        return df.join(s, list(keys), "inner")
    return df.crossJoin(F.broadcast(s))


def outside_band(
    df: DataFrame,
    value: str,
    lower: str = "lower_bound",
    upper: str = "upper_bound",
) -> DataFrame:
    """Keep rows whose ``value`` is strictly above ``upper`` or strictly below
    ``lower``; a null bound keeps nothing."""
    v = F.col(value)
    return df.where((v > F.col(upper)) | (v < F.col(lower)))


def with_stats(df: DataFrame, value: str, keys: Sequence[str], k: float = 2.0) -> DataFrame:
    """Each row with its key's ``media`` and ``sigma`` of the non-null
    ``value`` (sample deviation; null with one value) and the bounds
    ``media -/+ k * sigma``.

    Computed as a window over the key rather than an aggregate joined back,
    so the input is read once and, when it is already hashed on ``keys`` (as
    after a per-key fill), nothing is shuffled."""
    w = Window.partitionBy(*keys)
    x = F.col(value).cast("double")
    # The average of equal values can differ from them in its last digit.
    equal = F.min(x).over(w) == F.max(x).over(w)
    media = F.when(equal, F.min(x).over(w)).otherwise(F.avg(x).over(w))
    sigma = F.when(equal & (F.count(x).over(w) > 1), 0.0).otherwise(F.stddev_samp(x).over(w))
    out = df.withColumn("media", media).withColumn("sigma", sigma)
    return out.withColumn("upper_bound", F.col("media") + F.lit(k) * F.col("sigma")).withColumn(
        "lower_bound", F.col("media") - F.lit(k) * F.col("sigma")
    )


def sigma_outliers(
    df: DataFrame, value: str, keys: Sequence[str], k: float = 2.0
) -> DataFrame:
    """Rows whose ``value`` lies strictly outside their key's mean plus or
    minus ``k`` sample standard deviations, with the statistics and bounds."""
    present = df.where(F.col(value).isNotNull())
    return outside_band(with_stats(present, value, keys, k), value)


def newest_first(df: DataFrame, day: str, keys: Sequence[str] = ()) -> DataFrame:
    """Order by ``keys`` ascending, then ``day`` descending.  Meant for reads:
    a global sort is a range shuffle, so apply it last, never before a write."""
    return df.orderBy(*[F.col(k).asc() for k in keys], F.col(day).desc())
