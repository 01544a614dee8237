"""Audits, payload counts, quote fills, casa and MXN spreads, snapshots and
publishing, on small invented rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rateloom.plans import audit, marts, staging
from rateloom.sources import publish
from tests import worked_example as wx

RAW = "id bigint, market string, source_file string, ingested_at timestamp, raw_payload string"
T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def _obs(raw):
    return marts.observations(
        staging.stage_bcra(raw["bcra_tipo_cambio"], with_position=True),
        staging.stage_dolarapi(raw["dolarapi"], with_position=True),
        staging.stage_banxico(raw["banxico"], with_position=True),
    )


def test_payload_counts_odd_shapes(spark):
    # Invented payloads of every shape the feeds can send.
    def mk(rows):
        return spark.createDataFrame(rows, RAW)

    raw = {
        "bcra_variables": mk([(1, "m", "variables_20260601_000000.json", T0, '{"results":[1,2,3]}'),
                              (2, "m", "variables_20260601_000001.json", T0, '[1,2]')]),
        "bcra_tipo_cambio": mk([(1, "m", "a.json", T0, '{"results":[]}'),
                                (2, "m", "b.json", T0, '{"results":[{"detalle":[{},{}]},{"detalle":[{}]}]}')]),
        "dolarapi": mk([(1, "m", "c.json", T0, '[{},{},null]')]),
        "banxico": mk([(1, "m", "d.json", T0, '{"bmx":{"series":[{"datos":[{},{}]},{"idSerie":"x"}]}}'),
                       (2, "m", "e.json", T0, '{"bmx":{"series":[]}}')]),
    }
    got = {(r["source"], r["raw_id"]): (r["records"], r["series_count"])
           for r in audit.payload_counts(raw).collect()}
    assert got == {
        ("bcra_variables", 1): (3, None), ("bcra_variables", 2): (2, None),
        ("bcra_tipo_cambio", 1): (0, None), ("bcra_tipo_cambio", 2): (2, None),
        ("dolarapi", 1): (3, None),
        ("banxico", 1): (2, 2), ("banxico", 2): (0, 0),
    }


def test_revision_audit(spark):
    raw = wx.raw_tables(spark)
    rows = audit.revision_audit(_obs(raw)).collect()
    by_key = {(r["feed"], r["series"], r["fecha_local"].isoformat()): r for r in rows}
    r = by_key[("bcra", "bcra", "2026-06-19")]
    assert (r["versions"], r["distinct_values"], r["first_value"], r["latest_value"], r["changed"]) == (
        2, 2, Decimal("1005.0000"), Decimal("1000.0000"), True)
    r = by_key[("bcra", "bcra", "2026-06-22")]
    assert (r["versions"], r["changed"]) == (2, False)


def test_late_loads(spark):
    raw = spark.createDataFrame([
        (1, "m", "tipo_cambio_20260601_120000.json", dt.datetime(2026, 6, 1, 13, 0), "{}"),
        (2, "m", "tipo_cambio_20260601_120000.json", dt.datetime(2026, 6, 3, 12, 0), "{}"),
        (3, "m", "raro.json", dt.datetime(2026, 6, 3, 12, 0), "{}"),
    ], RAW)
    r = audit.late_loads({"banxico": raw}).first()
    assert (r["files"], r["late_files"], r["max_delay_hours"]) == (3, 1, 48.0)


def test_quote_fill_and_casa_spreads(spark):
    raw = wx.raw_tables(spark)
    latest = marts.latest_observations(_obs(raw))
    filled = marts.quote_fill(latest, "2026-06-29")
    rows = {r["fecha"].isoformat(): r for r in filled.collect()}
    # Blue is carried three days after 23 June, then dropped; leading days
    # before the first tarjeta quote are never flagged.
    assert rows["2026-06-26"]["venta_blue"] == Decimal("1020.0000")
    assert rows["2026-06-26"]["venta_blue_is_filled"] is True
    assert rows["2026-06-27"]["venta_blue"] is None
    assert rows["2026-06-18"]["venta_tarjeta_is_filled"] is False
    daily = marts.daily_rates(marts.latest_observations(marts.daily_inputs(_obs(raw))), "2026-06-29")
    cs = {(r["fecha"].isoformat(), r["casa"]): r for r in marts.casa_spreads(daily, filled).collect()}
    assert len(cs) == 12 * 7
    assert cs[("2026-06-18", "oficial")]["spread_pct"] == Decimal("0.63")
    assert cs[("2026-06-29", "tarjeta")]["spread_pct"] == Decimal("30.00")
    assert cs[("2026-06-27", "blue")]["spread_pct"] is None


def test_mxn_interbank_spread(spark):
    raw = wx.raw_tables(spark)
    rows = marts.mxn_interbank_spread(marts.latest_observations(_obs(raw))).collect()
    assert [(r["fecha_local"].isoformat(), r["spread_pct"]) for r in rows] == [
        ("2026-06-23", Decimal("0.2899"))]


def test_publish_keeps_complete_versions(spark, tmp_path):
    wh = str(tmp_path / "wh")
    first = publish.publish_table(spark, spark.range(3), wh, "mart")
    second = publish.publish_table(spark, spark.range(5), wh, "mart")
    assert publish.published_versions(spark, wh, "mart") == sorted(
        [f"file:{first}", f"file:{second}"])
    assert publish.read_published(spark, wh, "mart").count() == 5
    assert spark.table("mart").count() == 5


def test_rate_volatility_against_a_plain_model(spark):
    import math
    import random
    import statistics

    rnd = random.Random(7)
    start = dt.date(2026, 1, 1)
    rows, values = [], []
    level = 100.0
    for i in range(60):
        real = rnd.random() > 0.25
        level *= math.exp(rnd.gauss(0, 0.01))
        v = Decimal(f"{level:.4f}")
        rows.append(("m", start + dt.timedelta(i), v if real else v, v, None, not real, False, False))
        if real:
            values.append(float(v))
    daily = spark.createDataFrame(
        rows, "market string, fecha date, bcra_oficial decimal(12,4), dolar_blue decimal(12,4), "
              "mxn_fix decimal(12,4), bcra_is_filled boolean, dolar_blue_is_filled boolean, "
              "mxn_is_filled boolean")
    got = [r for r in marts.rate_volatility(daily, window=5).where(F.col("series") == "bcra_oficial")
           .orderBy("fecha").collect()]
    assert len(got) == len(values)
    returns = [None] + [math.log(b / a) for a, b in zip(values, values[1:])]
    for i, r in enumerate(got):
        assert (r["log_return"] is None) == (returns[i] is None)
        if returns[i] is not None:
            assert r["log_return"] == pytest.approx(returns[i], rel=1e-9)
        window = [x for x in returns[max(0, i - 4): i + 1] if x is not None]
        if len(window) == 5:
            assert r["volatility"] == pytest.approx(statistics.stdev(window), rel=1e-9)
        else:
            assert r["volatility"] is None


def test_unnest_and_json_paths_on_odd_payloads(spark):
    import json

    from rateloom.functions.json import json_at, json_text, parse_payload
    from rateloom.operators.flatten import unnest

    # Invented payloads: a null element, repeated keys, an empty array and an object.
    df = spark.createDataFrame(
        [(1, '[{"casa": "blue", "x": {"nota": "larga"}}, null, {"casa": "blue", "x": {"nota": "larga"}}]'),
         (2, '[]'), (3, '{"casa": "blue"}'),
         (4, '{"results": [{"idVariable": 4, "idVariable": 5, "detalle": []}, {"idVariable": 9}]}')],
        "id int, payload string",
    ).select("id", parse_payload("payload").alias("v"))
    rows = unnest(df, "v", "$", "e", "pos").select("id", "pos", F.to_json("e").alias("t")).collect()
    assert [(r["id"], r["pos"]) for r in sorted(rows)] == [(1, 0), (1, 1), (1, 2)]
    by_pos = {r["pos"]: r["t"] for r in rows}
    assert by_pos[1] == "null"
    assert json.loads(by_pos[0]) == json.loads(by_pos[2]) == {"casa": "blue", "x": {"nota": "larga"}}
    r = df.where("id = 4").select(
        F.to_json(json_at("v", "$.results[0]")).alias("first"),
        F.try_variant_get("v", "$.results[0].idVariable", "int").alias("idv"),
        json_text("v", "$.results[5].idVariable").alias("past_end"),
        json_text("v", "$.results[0].idVariable.deeper").alias("into_scalar"),
    ).first()
    assert json.loads(r["first"]) == {"idVariable": 5, "detalle": []}
    assert (r["idv"], r["past_end"], r["into_scalar"]) == (5, None, None)
