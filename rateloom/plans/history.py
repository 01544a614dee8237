"""How rates and spreads changed over longer periods."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateloom.functions.arith import spread_pct


def best_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series into runs so that the squared deviations from each
    run's mean, plus ``penalty`` per run, are least in total; the start of each run.

    The best division up to each place is extended value by value.  A start that
    already costs more than the best division can't win later on and is dropped."""
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    best, came, starts = np.zeros(len(values) + 1), [0] * (len(values) + 1), np.array([0])
    for end in range(1, len(values) + 1):
        total = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts])**2 / (end - starts)
        pick = int(total.argmin())
        best[end], came[end] = total[pick] + penalty, starts[pick]
        starts = np.append(starts[total <= best[end]], end)
    cuts, at = [], len(values)
    while at:
        at = came[at]
        cuts.append(int(at))
    return cuts[::-1]


def _regimes(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("fecha")
    values = rows["value"].to_numpy()
    varied = len(values) > 1 and values.min() < values.max()
    cuts = best_cuts(values, 2 * values.var(ddof=1) * math.log(len(values))) if varied else [0]
    ends = [*cuts[1:], len(values)]
    return pa.table({
        "market": rows["market"].take(cuts), "regime": pa.array(range(1, len(cuts) + 1), pa.int32()),
        "first_day": rows["fecha"].take(cuts), "last_day": rows["fecha"].take([e - 1 for e in ends]),
        "days": pa.array([e - c for c, e in zip(cuts, ends)], pa.int64()),
        "media": pa.array([values[c:e].mean() for c, e in zip(cuts, ends)], pa.float64())})


def spread_regimes(spreads: DataFrame) -> DataFrame:
    """Each market's spreads divided into periods with a level of their own.

    A period costs twice the variance times the logarithm of the number of values,
    so noise makes none.  A market has at most one spread per calendar day, and
    one task holds them."""
    known = spreads.where(F.col("spread_arg_pct").isNotNull()).select(
        "market", "fecha", F.col("spread_arg_pct").cast("double").alias("value"))
    return known.groupBy("market").applyInArrow(
        _regimes, "market string, regime int, first_day date, last_day date, days bigint, media double")


def monthly_rates(returns: DataFrame) -> DataFrame:
    """Average and closing rate of each month, with the change of the closing rate
    since the month before that has one, from the real daily values that
    :func:`rateloom.plans.marts.rate_volatility` lists.  Values of 0 don't count."""
    by_month = returns.where(F.col("value") > 0).groupBy("market", "series", F.trunc("fecha", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("value").cast("decimal(30,4)").alias("total"),
        F.max_by("value", "fecha").alias("closing"))
    previous = F.lag("closing").over(Window.partitionBy("market", "series").orderBy("month"))
    average = F.round(F.col("total") / F.col("days").cast("decimal(8,0)"), 4).cast("decimal(12,4)")
    return by_month.select("market", "series", "month", "days", average.alias("average"), "closing",
                           spread_pct(F.col("closing"), previous).alias("change_pct"))


def return_shift(returns: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Whether the returns from ``first_day`` to ``last_day`` are distributed
    otherwise than those before, per market and series: the greatest distance
    between both cumulative shares (Kolmogorov-Smirnov) against its 5% level."""
    recent = F.col("fecha").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    known = returns.where(F.col("log_return").isNotNull() & (F.col("fecha") <= F.lit(last_day).cast("date")))
    # Equal returns of different prices may differ in the last digits.
    tied = known.groupBy("market", "series", F.round("log_return", 13).alias("x")).agg(
        F.count_if(recent).alias("recent"), F.count_if(~recent).alias("past"))
    series = Window.partitionBy("market", "series")
    upto, whole = series.orderBy("x").rowsBetween(Window.unboundedPreceding, 0), series
    merged = tied.select("market", "series", *(
        f(c).over(w).alias(n) for c in ("recent", "past") for f, w, n in (
            (F.sum, upto, f"{c}_upto"), (F.sum, whole, f"n_{c}")))).where("n_recent > 0 and n_past > 0")
    gap = F.abs(F.col("recent_upto") / F.col("n_recent") - F.col("past_upto") / F.col("n_past"))
    found = merged.groupBy("market", "series", "n_recent", "n_past").agg(F.max(gap).alias("distance"))
    threshold = 1.358 * F.sqrt((F.col("n_recent") + F.col("n_past")) / (F.col("n_recent") * F.col("n_past")))
    return found.withColumn("threshold", threshold).withColumn("shifted", F.col("distance") > F.col("threshold"))
