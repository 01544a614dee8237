"""Exact percentage arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spread_pct(quote: Column | str, base: Column | str, scale: int = 2) -> Column:
    """Premium of ``quote`` over ``base`` in percent, ``(quote - base) / base * 100``.

    Computed on decimals and rounded half away from zero to ``scale`` places
    (801 over 800 gives 0.13, 799 over 800 gives -0.13).  Null when either side
    is null or the base is 0.  The result type is ``decimal(20, scale)``.
    """
    q, b = _col(quote), _col(base)
    ratio = F.try_divide((q - b) * F.lit(100), F.when(b != 0, b))
    return F.round(ratio, scale).cast(f"decimal(20,{scale})")
