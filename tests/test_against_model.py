"""The Spark plans against the plain-Python model, on the smallest sample."""

import datetime as dt
import os

import pytest

from rateloom import jobs
from tests import model

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_staged_row_counts_and_values(spark, root):
    want = model.stage_bcra(model.load(root, "raw_bcra_tipo_cambio"))
    got = jobs.stage_bcra(spark, root).collect()
    assert len(got) == len(want)
    key = lambda r: (r["raw_id"], r["fecha_local"], r["valor"])
    assert sorted(map(key, got), key=str) == sorted(map(key, want), key=str)
    want_d = model.stage_dolarapi(model.load(root, "raw_dolarapi_cotizaciones"))
    got_d = jobs.stage_dolarapi(spark, root).collect()
    kd = lambda r: (r["raw_id"], r["casa"], r["venta"], r["compra"])
    assert sorted(map(kd, got_d), key=str) == sorted(map(kd, want_d), key=str)
    want_x = model.stage_banxico(model.load(root, "raw_banxico_series"))
    got_x = jobs.stage_banxico(spark, root).collect()
    kx = lambda r: (r["raw_id"], r["id_serie"], r["fecha_local"], r["valor"])
    assert sorted(map(kx, got_x), key=str) == sorted(map(kx, want_x), key=str)


def test_daily_rates_and_spreads(spark, root, tmp_path):
    want = model.daily_rates(root, AS_OF)
    got = jobs.daily_rates(spark, root, warehouse=str(tmp_path)).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["market"], r["fecha"])]
        assert (r["bcra_oficial"], r["dolar_blue"], r["mxn_fix"], r["bcra_is_filled"],
                r["dolar_blue_is_filled"], r["mxn_is_filled"]) == w, (r["market"], r["fecha"])
    sp = jobs.spreads(spark, root, warehouse=str(tmp_path)).collect()
    kept = {k: v for k, v in want.items() if v[0] is not None or v[2] is not None}
    assert len(sp) == len(kept)
    for r in sp:
        w = kept[(r["market"], r["fecha"])]
        assert r["spread_arg_pct"] == model.spread(w[1], w[0])


def test_raw_envelope_ids_are_new_and_unique(spark, root):
    from pyspark.sql import functions as F

    env = jobs.raw_envelope(spark, root, ingested_at="2026-07-01 00:00:00")
    assert env.where(" or ".join(f"{c} is null" for c in env.columns)).count() == 0
    assert env.groupBy("target", "id").count().where("count > 1").count() == 0
    for target in ("raw_bcra_tipo_cambio", "raw_dolarapi_cotizaciones", "raw_banxico_series",
                   "raw_bcra_variables"):
        top = spark.read.parquet(f"{root}/{target}.parquet").agg(F.max("id")).first()[0]
        low = env.where(F.col("target") == target).agg(F.min("id")).first()[0]
        assert low is None or low > top
    assert env.select("ingested_at").distinct().count() == 1


def test_run_clock_is_constant_per_run(spark, root, tmp_path):
    rows = jobs.run_clock_per_market(spark, root, calculated_at="2026-07-01 00:00:00").collect()
    assert rows and {r["as_of"].isoformat() for r in rows} == {"2026-06-30"}
    assert len({r["calculated_at"] for r in rows}) == 1
