"""Data checks whose result is the set of violating rows, and a report that
grades them by severity.

A check holds its violations as a DataFrame, or a row of counts that it shares
with other checks of the same table, so one pass over a table serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = (
    "table_name string, check_name string, column_name string, "
    "severity string, failures bigint, status string"
)


def not_null_failures(
    df: DataFrame, table: str, cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Per column of ``cols`` (and per ``keys``): the number of rows where it
    is null, as ``table_name, column_name, *keys, failures``; only counts
    above zero.  One aggregate over ``df`` serves all columns."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    counts = df.groupBy(*keys).agg(*aggs)
    long = counts.unpivot(list(keys), list(cols), "column_name", "failures")
    return long.where(F.col("failures") > 0).select(
        F.lit(table).alias("table_name"), "column_name", *keys, "failures"
    )


def not_null_where(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """Rows that meet ``condition`` but have a null ``col``."""
    return df.where(condition & F.col(col).isNull())


def unique_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null values of ``cols`` held by more than one row, with ``n``."""
    return (
        df.dropna(subset=list(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values of ``col`` outside ``values`` (exact match),
    with ``n`` = rows holding each."""
    c = F.col(col)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def column_counts(
    df: DataFrame, required: Sequence[str], col: str, values: Sequence[str]
) -> DataFrame:
    """One row of failure counts, from one pass over ``df``: per column of
    ``required`` its nulls, and in ``unexpected`` the distinct non-null values
    of ``col`` outside ``values``."""
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in required]
    by_value = df.groupBy(F.col(col).alias("__value")).agg(*nulls)
    value = F.col("__value")
    return by_value.agg(
        *[F.sum(c).alias(c) for c in required],
        F.count_if(value.isNotNull() & ~value.isin(list(values))).alias("unexpected"),
    )


@dataclass(frozen=True)
class Check:
    """One data check.

    ``violations`` holds the violating rows.  With ``count_column`` it is one
    row of counts instead, which several checks may share, and that column
    holds the failures of this one.
    """

    table_name: str
    check_name: str
    column_name: str
    severity: str
    violations: DataFrame
    count_column: str | None = None


class QualityGateError(RuntimeError):
    """Raised after the whole report is computed when an error check failed;
    ``report`` holds the report."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__("error checks failed: " + ", ".join(failed))
        self.report = report
        self.failed = failed


def _failure_counts(checks: Sequence[Check]) -> list[DataFrame]:
    """``check`` (its position) and ``failures``; checks that share a row of
    counts also share the frame, so the row is computed once."""
    parts, shared = [], {}
    for i, c in enumerate(checks):
        if c.count_column is None:
            parts.append(c.violations.agg(F.lit(i).alias("check"), F.count(F.lit(1)).alias("failures")))
        else:
            count = F.coalesce(F.col(c.count_column), F.lit(0)).cast("bigint")
            pair = F.struct(F.lit(i).alias("check"), count.alias("failures"))
            shared.setdefault(id(c.violations), (c.violations, []))[1].append(pair)
    return parts + [df.select(F.inline(F.array(*pairs))) for df, pairs in shared.values()]


def check_report(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """One row per check, in the given order: table, check, column,
    severity, failures and status (``pass`` at zero failures, else ``fail``
    for errors and ``warn`` for warnings).

    All failure counts are computed by one query; the report itself is one
    row per check, which is brought back and returned as a local frame so
    that judging it never recomputes the checks.
    """
    union = reduce(DataFrame.unionByName, _failure_counts(checks))
    failures = {r["check"]: r["failures"] for r in union.collect()}
    out = []
    for i, c in enumerate(checks):
        status = "pass" if failures[i] == 0 else ("fail" if c.severity == "error" else "warn")
        out.append((c.table_name, c.check_name, c.column_name, c.severity, failures[i], status))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def gate(report: DataFrame) -> DataFrame:
    """Return ``report`` when no error check failed; raise
    :class:`QualityGateError` otherwise.  Warnings never fail a run."""
    failed = [
        f"{r['table_name']}.{r['check_name']}({r['column_name']})"
        for r in report.where(F.col("status") == "fail").collect()
    ]
    if failed:
        raise QualityGateError(report, failed)
    return report
