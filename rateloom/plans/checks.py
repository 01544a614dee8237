"""The 22 data checks of the exchange-rate pipeline.

15 not-null checks, 3 accepted-value checks and 2 uniqueness checks are
errors; the spread's presence and its two-sigma band are warnings.  Failures
are offending rows, or offending distinct values for accepted values and
uniqueness, over all markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.operators.quality import (
    Check,
    accepted_values_violations,
    check_report,
    column_counts,
    not_null_failures,
    not_null_where,
    unique_violations,
)
from rateloom.plans import feeds
from rateloom.plans.marts import spread_anomalies

#: Required columns of each checked relation.
NOT_NULL = {
    feeds.STG_BCRA: ("raw_id", "fecha_local", "fecha_utc", "valor", "fuente"),
    feeds.STG_DOLARAPI: ("raw_id", "casa", "fecha_utc", "venta"),
    feeds.STG_BANXICO: ("raw_id", "id_serie", "fecha_local", "valor"),
    feeds.FX_DAILY_RATES: ("fecha",),
    feeds.FX_SPREADS: ("fecha",),
}

#: Accepted values: relation -> (column, values).
ACCEPTED = {
    feeds.STG_BCRA: ("fuente", (feeds.BCRA_FUENTE,)),
    feeds.STG_DOLARAPI: ("casa", feeds.CASAS),
    feeds.STG_BANXICO: ("id_serie", feeds.BANXICO_SERIES),
}


def not_null_by_market(tables: dict[str, DataFrame]) -> DataFrame:
    """The 15 not-null checks, one row per check and market with failures."""
    out = None
    for name, cols in NOT_NULL.items():
        part = not_null_failures(tables[name], name, cols, [feeds.MARKET])
        out = part if out is None else out.unionByName(part)
    return out


def accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The 3 accepted-value checks: each offending distinct value and count."""
    out = None
    for name, (col, values) in ACCEPTED.items():
        part = accepted_values_violations(tables[name], col, values).select(
            F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value", "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def missing_spreads(spreads_df: DataFrame) -> DataFrame:
    """Spread rows with both rates but no spread (a zero official rate)."""
    both = F.col("bcra_oficial").isNotNull() & F.col("dolar_blue").isNotNull()
    return not_null_where(spreads_df, "spread_arg_pct", both)


def preset(tables: dict[str, DataFrame]) -> list[Check]:
    """The 22 checks over ``tables``, keyed by the published names.  Each
    staged table is read once for all of its checks."""
    staged = {
        name: column_counts(tables[name], NOT_NULL[name], *ACCEPTED[name]) for name in ACCEPTED
    }
    checks: list[Check] = []
    for name, cols in NOT_NULL.items():
        for col in cols:
            if name in staged:
                checks.append(Check(name, "not_null", col, "error", staged[name], col))
            else:
                checks.append(Check(name, "not_null", col, "error", tables[name].where(F.col(col).isNull())))
    for name, (col, _) in ACCEPTED.items():
        checks.append(Check(name, "accepted_values", col, "error", staged[name], "unexpected"))
    for name in (feeds.FX_DAILY_RATES, feeds.FX_SPREADS):
        repeated = unique_violations(tables[name], [feeds.MARKET, "fecha"])
        checks.append(Check(name, "unique", "fecha", "error", repeated))
    sp = tables[feeds.FX_SPREADS]
    checks.append(
        Check(feeds.FX_SPREADS, "not_null_where", "spread_arg_pct", "warn", missing_spreads(sp)))
    checks.append(
        Check(feeds.FX_SPREADS, "spread_within_bounds", "spread_arg_pct", "warn", spread_anomalies(sp)))
    return checks


def quality_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Run the 22 checks and return their report (see
    :func:`rateloom.operators.quality.check_report`).  All counts are one
    query, so checks reading the same table share its scan and exchanges."""
    return check_report(spark, preset(tables))
