"""Alerts on silent feeds, with restarts, against successive load times."""

import datetime as dt
import random
from itertools import pairwise

from rateloom.sources.raw import RAW_SCHEMA, append_rows
from rateloom.streaming.silence import silences, watch_feeds

TABLES = {"bcra": "raw_bcra_tipo_cambio", "dolarapi": "raw_dolarapi_cotizaciones", "banxico": "raw_banxico_series"}
START, HOUR = dt.datetime(2026, 6, 1), dt.timedelta(hours=1)
LIMIT = 72 * HOUR


def deliver(spark, store, loads):
    for feed, table in TABLES.items():
        rows = [(i, market, f"{i}.json", at, "[]") for i, (market, f, at) in enumerate(loads) if f == feed]
        append_rows(spark, spark.createDataFrame(rows, RAW_SCHEMA), store, table)


def found(spark, alerts, end):
    return sorted(map(tuple, silences(spark, alerts, str(end)).collect()), key=repr)


def test_one_alert_per_silence_across_restarts(spark, scratch_dir):
    store, checkpoint, alerts = (f"{scratch_dir}/{n}" for n in ("store", "checkpoint", "alerts"))
    draw = random.Random(1)
    # Steps of exactly the limit, and just beyond it, are likely.
    loads = sorted(((draw.choice(["m1", "m2"]), draw.choice(list(TABLES)), START + HOUR * draw.randrange(0, 600, 12))
                    for _ in range(60)), key=lambda load: load[2])
    loads += [("m1", "bcra", START), ("m1", "bcra", START + LIMIT + dt.timedelta(microseconds=1))]
    end = START + 700 * HOUR
    waves = [START - HOUR, START + 150 * HOUR, START + 400 * HOUR, end + 1000 * HOUR]
    loads.append(("m2", "banxico", end + 10 * HOUR))  # after the end, so no delivery before it
    for first, last in pairwise(waves):
        deliver(spark, store, [load for load in loads if first < load[2] <= last])
        watch_feeds(spark, store, checkpoint, alerts).awaitTermination()
    times = {}
    for market, feed, at in loads:
        if at < end:
            times.setdefault((market, feed), set()).add(at)
    expected = [(*key, a, a + LIMIT, b) for key, ats in times.items() for a, b in pairwise([*sorted(ats), None])
                if (b or end) - a > LIMIT]
    assert found(spark, alerts, end) == sorted(expected, key=repr)
    log = spark.read.parquet(alerts)
    assert log.groupBy("market", "feed", "since", "resumed").count().where("count > 1").count() == 0


def test_an_alert_does_not_wait_for_its_feed(spark, scratch_dir):
    store, checkpoint, alerts = (f"{scratch_dir}/{n}" for n in ("store", "checkpoint", "alerts"))
    deliver(spark, store, [("m1", "bcra", START), ("m2", "dolarapi", START + 80 * HOUR)])
    watch_feeds(spark, store, checkpoint, alerts).awaitTermination()
    silent = ("m1", "bcra", START, START + LIMIT)
    assert found(spark, alerts, START + 100 * HOUR) == [(*silent, None)]
    deliver(spark, store, [("m1", "bcra", START + 90 * HOUR)])
    watch_feeds(spark, store, checkpoint, alerts).awaitTermination()
    assert found(spark, alerts, START + 100 * HOUR) == [(*silent, START + 90 * HOUR)]
