"""Text to number casts for rates and integer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The type every rate has from parsing to rounding.
RATE_TYPE = "decimal(12,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_rate(text: Column | str, strict: bool = False) -> Column:
    """Cast rate text to ``decimal(12,4)``, rounding half away from zero.

    White space around the number is ignored; sign, fraction and exponent are
    allowed.  Text that is not a decimal number (``'n/a'``, ``'1.234,56'``) or
    that does not fit (``'100000000'``) gives null, or raises when ``strict``
    (ANSI cast), so a bad value fails the first query that reads it.
    """
    t = _col(text)
    return t.cast(RATE_TYPE) if strict else t.try_cast(RATE_TYPE)


def to_int(text: Column | str, strict: bool = False) -> Column:
    """Cast text to an integer; see :func:`to_rate` for ``strict``."""
    t = _col(text)
    return t.cast("int") if strict else t.try_cast("int")
