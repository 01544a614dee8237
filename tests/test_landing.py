"""Landing scans, validation, routing and exactly-once loads."""

import datetime as dt
import os

from rateloom.functions.json import json_is_document
from rateloom.sources.raw import read_table
from tests import worked_example as wx

LOAD_TIME = dt.datetime(2026, 6, 30, 1, 0, 0)


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_document_check(spark):
    cases = {
        '{"a": 1}': True,
        '  \n{"a": 1}\n\t ': True,
        '{"a": 1, "a": 2}': True,
        '[1, 2]': True,
        '"texto con acentos: áé"': True,
        "5": True,
        "": False,
        "   ": False,
        '{"a": 1} trailing': False,
        '{"a": 1}{"b": 2}': False,
        '{"a": 1}]': False,
        '1, 2': False,
        '{"a": ': False,
        '[1,0] [': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", json_is_document("t").alias("ok")).collect()}
    assert got == cases


def test_refresh_after_ingest_publishes_and_checks(spark, scratch_dir, tmp_path):
    from rateloom.sources import publish
    from rateloom.streaming.refresh import refresh_after_ingest

    landing_root = str(tmp_path / "landing")
    for s, f, c in wx.FILES:
        _write(landing_root, f"m1/{s}/{f}", c)
    warehouse = scratch_dir + "/warehouse"
    args = dict(as_of="2026-06-29", calculated_at="2026-06-30 00:00:00", warehouse=warehouse)
    report = refresh_after_ingest(spark, landing_root, scratch_dir + "/store", scratch_dir + "/ck",
                                  **args)
    assert report.count() == 22
    assert publish.read_published(spark, warehouse, "fx_daily_rates").count() == 12
    # A second run with nothing new still rebuilds and publishes.
    again = refresh_after_ingest(spark, landing_root, scratch_dir + "/store", scratch_dir + "/ck",
                                 **args)
    assert again.collect() == report.collect()
    assert len(publish.published_versions(spark, warehouse, "fx_spreads")) == 2
