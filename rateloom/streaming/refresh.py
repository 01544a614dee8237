"""Keep the marts current: ingest what landed, then rebuild, publish and
check, on every run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rateloom.streaming.ingest import ingest_stream


def refresh_despite(failure: Exception | None, refresh: Callable[[], DataFrame]) -> DataFrame:
    """Run ``refresh`` and return its report, then raise the ``failure`` of the
    load before it, if any; a refresh that fails too is its cause."""
    try:
        report = refresh()
    except Exception as failed:
        if failure is None:
            raise
        raise failure from failed
    if failure is not None:
        raise failure
    return report


def refresh_after_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    as_of=None,
    calculated_at=None,
    warehouse: str | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Load the landing files that arrived since the last run (a stream with
    an available-now trigger, resumed from ``checkpoint``), then rebuild
    staging and both marts from the whole raw store, publish them and check
    them.

    The refresh runs even when nothing new landed, because the calendar
    grows with ``as_of``, and even when the ingestion failed: the marts
    depend only on the raw tables, so they are rebuilt from whatever was
    loaded.  An ingestion failure is raised after the refresh; a failed
    error check raises :class:`rateloom.operators.quality.QualityGateError`
    after the report when ``fail_on_error``.
    """
    from rateloom import jobs

    failure = None
    try:
        ingest_stream(spark, landing, store, checkpoint).awaitTermination()
    except Exception as exc:  # the marts are rebuilt from what was loaded before
        failure = exc
    return refresh_despite(
        failure, lambda: jobs.refresh(spark, store, as_of, calculated_at, warehouse, fail_on_error))
