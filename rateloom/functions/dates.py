"""Parsing of calendar days and instants from feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of the texts, checked before parsing so that Spark's more
# lenient parsers cannot widen them.
ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
DMY_DAY = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(text: Column, parsed: Column, strict: bool) -> Column:
    """``parsed``; when ``strict``, text that gave no value fails the query."""
    if not strict:
        return parsed
    bad = F.raise_error(F.concat(F.lit("not a date or instant: "), text))
    return F.when(text.isNotNull() & parsed.isNull(), bad).otherwise(parsed)


def parse_iso_day(text: Column | str, strict: bool = False) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or an impossible date,
    gives null.  A year typo such as 2036 is still a valid date."""
    t = _col(text)
    return _checked(t, F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd")), strict)


def parse_dmy_day(text: Column | str, strict: bool = False) -> Column:
    """Day-first ``D/M/YYYY`` text to a date, one- or two-digit day and month;
    anything else, or an impossible date, gives null."""
    t = _col(text)
    return _checked(t, F.when(t.rlike(DMY_DAY), F.try_to_date(t, "d/M/yyyy")), strict)


def parse_instant(text: Column | str, strict: bool = False) -> Column:
    """ISO-8601 text with a zone (``Z`` or an offset) to an instant, kept to
    the microsecond; text without a zone, or not an instant, gives null."""
    t = _col(text)
    return _checked(t, F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp")), strict)
