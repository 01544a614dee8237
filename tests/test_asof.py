"""As-of join against a nested loop."""

import datetime as dt
import random

import pytest

from rateloom.operators.asof import as_of_join

START = dt.datetime(2026, 1, 1)


def nested_loop(left, right, tolerance):
    out = []
    for key, at, name in left:
        fits = [(t, tie, v) for k, t, tie, v in right if k == key and None not in (at, t) and t <= at
                and (tolerance is None or (at - t).total_seconds() <= tolerance)]
        best = max(fits, default=None)
        out.append((key, at, name, best and best[0], best and best[2]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tolerance, bucket", [(None, 3600), (None, 10**9), (7200, 3600), (0, 1800)])
def test_equals_a_nested_loop(spark, tolerance, bucket):
    draw = random.Random(f"{tolerance} {bucket}")

    def key():
        return draw.choice(["hot", "hot", "hot", "cold", None])

    def time():  # many equal times
        return draw.choice([None, *[START + dt.timedelta(minutes=30 * draw.randrange(60))] * 9])

    left = [(key(), time(), f"row {i % 40}") for i in range(120)]
    right = [(key(), time(), i, draw.choice([None, i])) for i in range(60)]
    found = as_of_join(
        spark.createDataFrame(left, "k string, at timestamp, part string"),
        spark.createDataFrame(right, "k string, quoted timestamp, tie int, v int"),
        ["k"], "at", "quoted", ["v"], tolerance, ["tie"], bucket)
    assert found.columns == ["k", "at", "part", "quoted", "v"]
    assert sorted(map(tuple, found.collect()), key=repr) == nested_loop(left, right, tolerance)


def test_no_rows(spark):
    left = spark.createDataFrame([("a", START)], "k string, at timestamp")
    right = spark.createDataFrame([], "k string, quoted timestamp, v int")
    assert list(map(tuple, as_of_join(left, right, ["k"], "at", "quoted", ["v"]).collect())) == [("a", START, None, None)]
    assert as_of_join(left.limit(0), right, ["k"], "at", "quoted", ["v"]).count() == 0
