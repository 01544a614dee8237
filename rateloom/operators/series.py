"""Series operators: filters, latest-wins deduplication, pivots, calendars and
alignment of one-row-per-day series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_lit(day: Column | dt.date | str) -> Column:
    if isinstance(day, Column):
        return day
    return F.lit(day).cast("date") if isinstance(day, str) else F.lit(day)


def select_series(df: DataFrame, col: str, ids: Sequence[str]) -> DataFrame:
    """Keep the rows whose ``col`` is one of ``ids`` (exact, case-sensitive);
    nulls and other ids are dropped, repeated rows stay repeated."""
    return df.where(F.col(col).isin(list(ids)))


def lookback(
    df: DataFrame, day: str, as_of: Column | dt.date | str, days: int = 7
) -> DataFrame:
    """Keep the rows whose ``day`` lies from ``as_of - days`` to ``as_of``,
    both ends included; null or later days are dropped.  With a literal
    ``as_of`` this is a range predicate that reaches the Parquet scan."""
    end = _day_lit(as_of)
    return df.where(F.col(day).between(F.date_sub(end, days), end))


def any_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the rows where at least one of ``cols`` is not null."""
    return df.dropna(how="all", subset=list(cols))


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order`` (all descending).

    Only the order decides, never the values, so a later null replaces an
    earlier value.  Null key parts form their own group.  The order must be
    unique within a key for the result to be deterministic.

    Planned as ``row_number() == 1`` over a window: Spark adds a partial
    ``WindowGroupLimit`` before the shuffle, so each map task sends at most
    one row per key, and the final pick runs after hashing on ``keys``.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (
        df.withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def pivot_series(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    mapping: Mapping[str, str],
) -> DataFrame:
    """Long to wide: one row per ``keys``, and for each ``label -> column`` of
    ``mapping`` the ``max`` of ``value`` over rows whose label equals it
    exactly (null when there is none).  Labels outside the mapping still give
    their key a row.  The values are listed, so no extra job collects them,
    and the aggregation combines partially before its shuffle."""
    aggs = [
        F.max(F.when(F.col(label) == F.lit(lab), F.col(value))).alias(out)
        for lab, out in mapping.items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def series_start(df: DataFrame, day: str, keys: Sequence[str]) -> DataFrame:
    """Earliest non-null ``day`` per ``keys`` as column ``first_day``."""
    return (
        df.where(F.col(day).isNotNull())
        .groupBy(*keys)
        .agg(F.min(day).alias("first_day"))
    )


def date_spine(
    anchor: DataFrame,
    start: str,
    as_of: Column | dt.date | str,
    keys: Sequence[str],
    day: str = "fecha",
) -> DataFrame:
    """Every day from ``start`` to ``as_of`` inclusive, per row of ``anchor``.

    ``anchor`` has one row per key with its start day (see
    :func:`series_start`); ``as_of`` is a date or a column of ``anchor``, so
    calendars can end on different days per key.  A key whose start is after
    its end gets no rows.  Each calendar is generated inside the task that
    holds its anchor row, without any shuffle.
    """
    end = _day_lit(as_of)
    return (
        anchor.where(F.col(start) <= end)
        .select(*keys, F.explode(F.sequence(F.col(start), end, F.expr("interval 1 day"))).alias(day))
    )


def align(
    spine: DataFrame,
    series: Sequence[tuple[DataFrame, str]],
    keys: Sequence[str],
    day: str = "fecha",
) -> DataFrame:
    """Left-join one-row-per-day series onto a calendar.

    Each entry of ``series`` is ``(frame, day_column)``; the frame holds
    ``keys``, its day column and value columns, with at most one row per key
    and day.  Rows on days outside the calendar are dropped; nothing is
    filled.  All joins are on ``keys + [day]``, so sides already hashed on
    those columns by their deduplication are joined without re-shuffling.
    """
    out = spine
    for frame, frame_day in series:
        renamed = frame.withColumnRenamed(frame_day, day) if frame_day != day else frame
        out = out.join(renamed, [*keys, day], "left")
    return out


def densify(
    df: DataFrame,
    day: str,
    keys: Sequence[str],
    end: Column | dt.date | str,
    values: Sequence[str],
    starts_when: Column | None = None,
    out_day: str = "fecha",
) -> DataFrame:
    """A dense daily calendar per key from sparse one-row-per-day input.

    Each key's calendar runs from its first ``day`` (the first where
    ``starts_when`` holds, when given) to ``end``; ``values`` keep their
    value on their own day and are null on the days in between.  Rows before
    the start or after ``end`` are dropped, and a key with no start gets no
    rows.  One window per key finds the start and each row's next day, and
    every row expands to the days up to the next one, so no calendar is
    joined back: the output stays partitioned by ``keys`` for the windows
    that usually follow.
    """
    src = df.where(F.col(day).isNotNull())
    stop = _day_lit(end)
    w = Window.partitionBy(*keys).orderBy(F.col(day))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.col(day) if starts_when is None else F.when(starts_when, F.col(day))
    start = F.min(first).over(whole)
    nxt = F.lead(F.col(day)).over(w)
    # ``greatest`` skips nulls, so the start is required explicitly.
    lo = F.when(start.isNotNull(), F.greatest(F.col(day), start))
    hi = F.least(F.coalesce(F.date_sub(nxt, 1), stop), stop)
    ranged = src.select(*keys, day, *values, lo.alias("__lo"), hi.alias("__hi")).where(
        F.col("__lo").isNotNull() & (F.col("__lo") <= F.col("__hi"))
    )
    days = ranged.select(
        *keys, day, *values,
        F.explode(F.sequence("__lo", "__hi", F.expr("interval 1 day"))).alias("__d"),
    )
    own = F.col("__d") == F.col(day)
    return days.select(*keys, F.col("__d").alias(out_day), *[F.when(own, F.col(c)).alias(c) for c in values])
