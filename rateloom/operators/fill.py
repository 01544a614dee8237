"""Gaps and islands over a dense daily calendar: island numbers, carried
values, gap ages, the staleness cap and fill flags.

All functions share one window, partitioned by the series keys and ordered by
day, so any number of filled columns costs one shuffle and one sort.  On a
calendar with one row per day a row count and a day count agree, which lets
the bounded carry use a fixed ``ROWS`` frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _running(day: str, keys: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(F.col(day))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def island_id(value: Column | str, day: str, keys: Sequence[str]) -> Column:
    """Running count of non-null values up to and including each day: every
    real value opens a new island; days before the first value are island 0."""
    return F.count(_col(value)).over(_running(day, keys))


def carry_last(value: Column | str, day: str, keys: Sequence[str]) -> Column:
    """The last non-null value at or before each day, however old."""
    return F.last(_col(value), ignorenulls=True).over(_running(day, keys))


def gap_age(value: Column | str, day: str, keys: Sequence[str]) -> Column:
    """Days since the last real value (0 on a day with its own value); before
    the first value, days since the calendar's first day."""
    w = _running(day, keys)
    last_real = F.max(F.when(_col(value).isNotNull(), F.col(day))).over(w)
    first_day = F.first(F.col(day)).over(w)
    return F.datediff(F.col(day), F.coalesce(last_real, first_day)).cast("bigint")


def cap_stale(value: Column | str, age: Column | str, limit: int = 3) -> Column:
    """Null a carried value once its age exceeds ``limit`` days."""
    return F.when(_col(age) <= limit, _col(value))


def fill_flag(original: Column | str, age: Column | str, limit: int = 3) -> Column:
    """True where the day has no value of its own and its age is at most
    ``limit``.  Before a series' first value the age counts from the calendar
    start, so the first ``limit + 1`` days are flagged although still null."""
    return _col(original).isNull() & (_col(age) <= limit)


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    day: str,
    keys: Sequence[str],
    limit: int = 3,
    flag_leading: bool = True,
    flag_suffix: str = "_is_filled",
    flag_names: dict[str, str] | None = None,
) -> DataFrame:
    """Capped forward fill of each of ``cols`` with a flag column per column.

    ``df`` must hold one row per key and calendar day with no gaps.  Each
    column takes its own value, else the last value of the previous ``limit``
    days, else null.  The flag is :func:`fill_flag` when ``flag_leading``
    (leading empty days flagged), or "own value null and filled value not
    null" otherwise.  Flags default to ``<col><flag_suffix>``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(day))
    bounded = w.rowsBetween(-limit, Window.currentRow)
    names = flag_names or {}
    out = df
    originals = {c: f"__orig_{c}" for c in cols}
    for c in cols:
        out = out.withColumn(originals[c], F.col(c))
    for c in cols:
        orig = F.col(originals[c])
        filled = F.last(orig, ignorenulls=True).over(bounded)
        if flag_leading:
            age = gap_age(orig, day, keys)
            flag = fill_flag(orig, age, limit)
        else:
            flag = orig.isNull() & filled.isNotNull()
        out = out.withColumn(c, filled).withColumn(names.get(c, c + flag_suffix), flag)
    return out.drop(*originals.values())
