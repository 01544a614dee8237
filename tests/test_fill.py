"""Gaps-and-islands operators against a plain model on every null pattern of
ten days."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from rateloom.operators import fill

DAYS = 10
START = dt.date(2026, 1, 1)


def _model(values, limit=3):
    out = []
    last = None
    for i, v in enumerate(values):
        if v is not None:
            last = i
        island = sum(1 for x in values[: i + 1] if x is not None)
        age = i - last if last is not None else i
        carry = values[last] if last is not None else None
        out.append((island, carry, age, carry if age <= limit else None, v is None and age <= limit))
    return out


@pytest.fixture(scope="module")
def patterns(spark):
    rows = []
    for k, mask in enumerate(itertools.product([0, 1], repeat=DAYS)):
        for i, present in enumerate(mask):
            rows.append((k, START + dt.timedelta(i), (k * 10 + i) if present else None))
    return spark.createDataFrame(rows, "k int, fecha date, v int")


def test_every_null_pattern(spark, patterns):
    age = fill.gap_age("v", "fecha", ["k"])
    got = patterns.select(
        "k", "fecha", "v",
        fill.island_id("v", "fecha", ["k"]).alias("island"),
        fill.carry_last("v", "fecha", ["k"]).alias("carry"),
        age.alias("age"),
        fill.cap_stale(fill.carry_last("v", "fecha", ["k"]), age).alias("capped"),
        fill.fill_flag(F.col("v"), age).alias("flag"),
    ).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r["k"], []).append(r)
    assert len(by_key) == 2 ** DAYS
    for k, rows in by_key.items():
        rows.sort(key=lambda r: r["fecha"])
        want = _model([r["v"] for r in rows])
        have = [(r["island"], r["carry"], r["age"], r["capped"], r["flag"]) for r in rows]
        assert have == want, k


def test_forward_fill_equals_the_island_rules(spark, patterns):
    filled = fill.forward_fill(patterns, ["v"], "fecha", ["k"], limit=3)
    age = fill.gap_age("v", "fecha", ["k"])
    parts = patterns.select(
        "k", "fecha",
        fill.cap_stale(fill.carry_last("v", "fecha", ["k"]), age).alias("v"),
        fill.fill_flag(F.col("v"), age).alias("v_is_filled"),
    )
    assert filled.exceptAll(parts).count() == 0
    assert parts.exceptAll(filled).count() == 0


def test_forward_fill_never_changes_a_real_value(spark, patterns):
    filled = fill.forward_fill(patterns, ["v"], "fecha", ["k"]).withColumnRenamed("v", "f")
    joined = patterns.join(filled, ["k", "fecha"])
    assert joined.where(F.col("v").isNotNull() & (F.col("v") != F.col("f"))).count() == 0
    assert joined.where(F.col("v").isNotNull() & F.col("v_is_filled")).count() == 0


def test_unflagged_leading_days(spark):
    rows = [(1, START + dt.timedelta(i), v) for i, v in enumerate([None, None, 5, None])]
    df = spark.createDataFrame(rows, "k int, fecha date, v int")
    out = fill.forward_fill(df, ["v"], "fecha", ["k"], flag_leading=False).orderBy("fecha")
    assert [r["v_is_filled"] for r in out.collect()] == [False, False, False, True]
