"""Refreshing only what changed equals a full rebuild after any load."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from rateloom import jobs
from rateloom.plans import feeds
from rateloom.sources import publish
from rateloom.sources.raw import RAW_SCHEMA, append_rows

FIRST_LOAD = dt.datetime(2026, 6, 1)


def payload(draw, table, day):
    """An invented response about a few days up to ``day``."""
    days = [day - dt.timedelta(days=draw.choice([0, 0, 1, 2, 5, 30, -20])) for _ in range(draw.randrange(4))]

    def value():
        return draw.choice([None, "n/a", draw.randrange(900, 1100), draw.randrange(900, 1100)])

    if table == "raw_bcra_tipo_cambio":
        return {"results": [{"idVariable": 4, "detalle": [{"fecha": d.isoformat(), "valor": value()} for d in days]}]}
    if table == "raw_dolarapi_cotizaciones":
        return [{"casa": draw.choice(["blue", "oficial", "bolsa"]), "venta": value(),
                 "fechaActualizacion": f"{d}T12:00:00.000Z"} for d in days]
    points = [{"fecha": d.strftime("%d/%m/%Y"), "dato": value()} for d in days]
    return {"bmx": {"series": [{"idSerie": draw.choice(["SF60653", "SF46410"]), "datos": points}]}}


def load(spark, store, draw, number, markets):
    """Append invented payloads of ``markets`` to the raw tables."""
    at = FIRST_LOAD + dt.timedelta(hours=6 * number)
    for table in ("raw_bcra_tipo_cambio", "raw_dolarapi_cotizaciones", "raw_banxico_series"):
        rows = [(number * 1000 + i, draw.choice(markets), f"{number}-{i}.json", at,
                 json.dumps(payload(draw, table, at.date()))) for i in range(draw.randrange(1, 7))]
        append_rows(spark, spark.createDataFrame(rows, RAW_SCHEMA), store, table)


def compared(df):
    return sorted(map(tuple, df.drop("calculated_at").collect()), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_full_rebuild_after_every_load(spark, scratch_dir, seed):
    draw, warehouse = random.Random(seed), f"{scratch_dir}/warehouse"
    before = {}
    for number, as_of in enumerate(["2026-06-03", "2026-06-03", "2026-06-03", "2026-06-09"]):
        markets = ["m1", "m2", "m3"] if number == 0 else [draw.choice(["m1", "m2", "m4"])]
        load(spark, scratch_dir, draw, number, markets)
        stamp = f"2026-06-10 00:00:0{number}"
        changes = jobs.refresh_changed(spark, scratch_dir, as_of, stamp, warehouse).collect()
        mart = publish.read_published(spark, warehouse, feeds.FX_SPREADS)
        assert compared(mart) == compared(jobs.build_spreads(spark, scratch_dir, as_of))
        now = {(r["market"], r["fecha"]): tuple(r)[2:-1] for r in mart.collect()}
        assert {(r["market"], r["fecha"]) for r in changes} == {
            k for k in before | now if before.get(k) != now.get(k)}
        if as_of == "2026-06-03" and number:  # markets without new payloads keep their rows
            rebuilt = mart.where(F.col("calculated_at") == F.lit(stamp).cast("timestamp")).select("market")
            assert {r["market"] for r in rebuilt.distinct().collect()} <= set(markets)
        before = now
    assert jobs.refresh_changed(spark, scratch_dir, "2026-06-09", None, warehouse).count() == 0
