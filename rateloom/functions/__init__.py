"""Column-level scalar functions.

All of them build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from rateloom.functions.arith import spread_pct
from rateloom.functions.casts import to_int, to_rate
from rateloom.functions.clock import day_of, local_to_utc, run_clock
from rateloom.functions.dates import parse_dmy_day, parse_instant, parse_iso_day
from rateloom.functions.json import (
    json_array,
    json_at,
    json_is_document,
    json_text,
    parse_payload,
)

__all__ = [
    "day_of",
    "json_array",
    "json_at",
    "json_is_document",
    "json_text",
    "local_to_utc",
    "parse_dmy_day",
    "parse_instant",
    "parse_iso_day",
    "parse_payload",
    "run_clock",
    "spread_pct",
    "to_int",
    "to_rate",
]
