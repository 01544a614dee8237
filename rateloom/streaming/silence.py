"""Alerts on feeds that have fallen silent.

Every loaded file is a delivery of its market's feed.  Per market and feed a
streaming state keeps the last delivery, and a timer that is due once the feed
has been silent for too long.  Time is that of the loads: any later load of any
feed lets timers run out, so no alert waits for its own feed to resume.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rateloom.plans import feeds
from rateloom.session import configure
from rateloom.sources.raw import RAW_SCHEMA, table_path

LIMIT_HOURS = 72
#: How much later than others a load may be read; alerts wait as long.
LATENESS = "1 second"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT_SCHEMA = "market string, feed string, since bigint, resumed bigint"


class SilenceWatch(StatefulProcessor):
    """Gives a row when a feed has been silent for more than ``limit``
    microseconds, and another when it resumes (one for both if it already has)."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at bigint, alerted boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        at, alerted = self.last.get() if self.last.exists() else (None, False)
        for now in sorted({row["at"] for row in rows}):
            if at is not None and now <= at:
                continue
            if at is not None and now - at > self.limit:
                yield Row(market=key[0], feed=key[1], since=at, resumed=now)
            at, alerted = now, False
        self.last.update((at, alerted))
        for due in list(self.handle.listTimers()):
            self.handle.deleteTimer(due)
        if not alerted:
            self.handle.registerTimer((at + self.limit) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        at, alerted = self.last.get()
        if not alerted:
            self.last.update((at, True))
            yield Row(market=key[0], feed=key[1], since=at, resumed=None)


def stream_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Load times of the rate feeds' files (``market, feed, ingested_at``), as one
    stream over all their raw tables, so that no feed's time runs ahead."""
    names = {table: feeds.FEEDS[source] for source, table in feeds.RAW_TABLES.items() if source in feeds.FEEDS}
    files = spark.readStream.schema(RAW_SCHEMA).parquet(table_path(store, f"{{{','.join(names)}}}"))
    table = F.regexp_extract("_metadata.file_path", rf"/({'|'.join(names)})\.parquet", 1)
    feed = F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), table)
    return files.select("market", feed.alias("feed"), "ingested_at")


def watch_feeds(
    spark: SparkSession, store: str, checkpoint: str, alerts: str,
    limit_hours: int = LIMIT_HOURS, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that appends alerts to the folder ``alerts``.

    Restarted from ``checkpoint`` it goes on where it stopped, and the file sink
    keeps each alert once.  Loads are to be read in the order of their times, up to
    :data:`LATENESS`."""
    configure(spark)
    deliveries = stream_deliveries(spark, store).withWatermark("ingested_at", LATENESS)
    found = deliveries.select("market", "feed", "ingested_at", F.unix_micros("ingested_at").alias("at")).groupBy(
        "market", "feed").transformWithState(
        SilenceWatch(limit_hours * 3_600_000_000), ALERT_SCHEMA, "Append", "EventTime")
    writer = found.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    writer = writer.trigger(availableNow=True) if available_now else writer
    other = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, STATE_STORE)  # timers need it; a query keeps what it started with
    try:
        return writer.start(alerts)
    finally:
        spark.conf.set(STATE_STORE_SETTING, other)


def silences(spark: SparkSession, alerts: str, end: str, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """All silences alerted before ``end``: since when, the time of the alert, and
    when the feed resumed, null if it hadn't by then."""
    end_at, limit = F.lit(end).cast("timestamp"), F.make_dt_interval(hours=F.lit(limit_hours))
    log = spark.read.schema(ALERT_SCHEMA).parquet(alerts)
    known = log.groupBy("market", "feed", F.timestamp_micros("since").alias("silent_since")).agg(
        F.timestamp_micros(F.max("resumed")).alias("resumed_at"))
    known = known.withColumn("alert_at", F.col("silent_since") + limit).where(F.col("alert_at") < end_at)
    return known.select("market", "feed", "silent_since", "alert_at",
                        F.when(F.col("resumed_at") < end_at, F.col("resumed_at")).alias("resumed_at"))
