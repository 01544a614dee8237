"""Zone conversions and the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_to_utc(day: Column | str, tz: str, hour: int = 0) -> Column:
    """The instant at which ``day`` reaches ``hour``:00 wall-clock time in zone
    ``tz``, following the zone's historical rules (daylight saving included)."""
    d = _col(day)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(0), F.lit(0), F.lit(tz)
    )


def day_of(ts: Column | str, tz: str = "UTC") -> Column:
    """The calendar day of an instant in zone ``tz`` (the session runs in UTC)."""
    t = _col(ts)
    if tz == "UTC":
        return F.to_date(t)
    return F.to_date(F.from_utc_timestamp(t, tz))


def run_clock(
    as_of: dt.date | str | None = None,
    calculated_at: dt.datetime | str | None = None,
) -> tuple[Column, Column]:
    """The run's date and timestamp as literal columns.

    ``as_of`` defaults to today and ``calculated_at`` to the moment this is
    called (the run's start), so every row of a run carries the same values
    and a rerun with the same parameters reproduces the same marts.
    """
    now = dt.datetime.now(dt.timezone.utc)
    if as_of is None:
        as_of = now.date()
    if calculated_at is None:
        calculated_at = now
    day = F.lit(as_of).cast("date")
    stamp = F.lit(calculated_at).cast("timestamp")
    return day, stamp
