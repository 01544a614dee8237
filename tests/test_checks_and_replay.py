"""The check report, the replay of past days and the streaming latest state."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rateloom.operators.quality import QualityGateError, gate
from rateloom.plans import checks, feeds, marts, staging
from tests import worked_example as wx


def _tables(spark, raw):
    st = {
        feeds.STG_BCRA: staging.stage_bcra(raw["bcra_tipo_cambio"]),
        feeds.STG_DOLARAPI: staging.stage_dolarapi(raw["dolarapi"]),
        feeds.STG_BANXICO: staging.stage_banxico(raw["banxico"]),
    }
    obs = marts.observations(
        staging.stage_bcra(raw["bcra_tipo_cambio"], with_position=True),
        staging.stage_dolarapi(raw["dolarapi"], with_position=True),
        staging.stage_banxico(raw["banxico"], with_position=True),
    )
    daily = marts.daily_rates(marts.latest_observations(obs), "2026-06-29")
    st[feeds.FX_DAILY_RATES] = daily
    st[feeds.FX_SPREADS] = marts.spreads(daily, "2026-06-30 00:00:00")
    return st


def test_report_on_the_worked_example(spark):
    report = checks.quality_report(spark, _tables(spark, wx.raw_tables(spark))).collect()
    assert len(report) == 22
    by_status = {}
    for r in report:
        by_status.setdefault(r["status"], []).append((r["check_name"], r["column_name"]))
    # The tarjeta quote has no compra, which no check requires; the only
    # finding is the anomaly on the last day.
    assert by_status.get("warn") == [("spread_within_bounds", "spread_arg_pct")]
    assert "fail" not in by_status
    assert len(by_status["pass"]) == 21
    assert sum(1 for r in report if r["severity"] == "error") == 20


def test_checks_fail_on_injected_faults(spark):
    raw = wx.raw_tables(spark)
    # Invented faults: an unknown casa, a null casa and a zero official rate.
    bad_quotes = spark.createDataFrame(
        [(90, "m1", "cotizaciones_20260625_000000.json", wx.LOAD_TIME,
          '[{"casa":"Blue","venta":1},{"casa":"blue","venta":2},{"casa":null,"venta":3}]')],
        "id bigint, market string, source_file string, ingested_at timestamp, raw_payload string",
    )
    zero_rate = spark.createDataFrame(
        [(91, "m1", "tipo_cambio_20260625_000000.json", wx.LOAD_TIME,
          '{"results":[{"idVariable":4,"detalle":[{"fecha":"2026-06-24","valor":0}]}]}')],
        "id bigint, market string, source_file string, ingested_at timestamp, raw_payload string",
    )
    raw["dolarapi"] = raw["dolarapi"].unionByName(bad_quotes)
    raw["bcra_tipo_cambio"] = raw["bcra_tipo_cambio"].unionByName(zero_rate)
    report = checks.quality_report(spark, _tables(spark, raw))
    rows = {(r["table_name"], r["check_name"], r["column_name"]): r for r in report.collect()}
    assert rows[(feeds.STG_DOLARAPI, "accepted_values", "casa")]["failures"] == 1
    assert rows[(feeds.STG_DOLARAPI, "not_null", "casa")]["failures"] == 1
    assert rows[(feeds.FX_SPREADS, "not_null_where", "spread_arg_pct")]["status"] == "warn"
    with pytest.raises(QualityGateError) as failed:
        gate(report)
    assert failed.value.report.count() == 22


def test_replay_equals_a_run_per_day(spark):
    raw = wx.raw_tables(spark)
    # Spread the loads over several invented days so that the replay sees
    # the history grow.
    for source, df in raw.items():
        stamp = F.to_timestamp(F.regexp_extract("source_file", r"_(\d{8}_\d{6})\.json$", 1),
                               "yyyyMMdd_HHmmss")
        raw[source] = df.withColumn("ingested_at", stamp + F.expr("interval 30 minutes"))
    obs = marts.observations(
        staging.stage_bcra(raw["bcra_tipo_cambio"], with_position=True),
        staging.stage_dolarapi(raw["dolarapi"], with_position=True),
        staging.stage_banxico(raw["banxico"], with_position=True),
    )
    replay = marts.point_in_time_spreads(obs, "2026-06-18", "2026-06-30")
    for day in ["2026-06-18", "2026-06-19", "2026-06-22", "2026-06-23", "2026-06-29", "2026-06-30"]:
        cutoff = F.lit(day).cast("date") + F.expr("interval 1 day")
        seen = obs.where(F.col("ingested_at") < cutoff)
        daily = marts.daily_rates(marts.latest_observations(marts.daily_inputs(seen)), day)
        want = marts.spreads(daily).drop("calculated_at")
        got = replay.where(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")
        assert got.exceptAll(want).count() == 0, day
        assert want.exceptAll(got).count() == 0, day


def _corrupt(spark, df, rows):
    """``df`` plus invented rows given as column -> value dicts."""
    from pyspark.sql.types import StructField, StructType

    nullable = StructType([StructField(f.name, f.dataType, True) for f in df.schema])
    extra = spark.createDataFrame([tuple(r.get(c) for c in df.columns) for r in rows], nullable)
    return df.unionByName(extra)


def test_every_check_fails_on_its_corruption(spark):
    tables = _tables(spark, wx.raw_tables(spark))
    tables = {k: v.cache() for k, v in tables.items()}
    day = dt.date(2026, 6, 20)
    bad = dict(tables)
    # Invented faulty rows, one or two per relation, that break every check.
    bad[feeds.STG_BCRA] = _corrupt(spark, tables[feeds.STG_BCRA], [
        {"market": "m1", "fuente": "otra"},
        {"market": "m1", "raw_id": 1, "fecha_local": day, "fecha_utc": dt.datetime(2026, 6, 20, 21)},
    ])
    bad[feeds.STG_DOLARAPI] = _corrupt(spark, tables[feeds.STG_DOLARAPI], [
        {"market": "m1", "casa": "Blue"},
        {"market": "m1"},
    ])
    bad[feeds.STG_BANXICO] = _corrupt(spark, tables[feeds.STG_BANXICO], [
        {"market": "m1", "id_serie": "SF99001"},
        {"market": "m1"},
    ])
    daily = tables[feeds.FX_DAILY_RATES]
    bad[feeds.FX_DAILY_RATES] = daily.unionByName(daily.where(F.col("fecha") == day)).unionByName(
        daily.where(F.col("fecha") == day).withColumn("fecha", F.lit(None).cast("date")))
    sp = tables[feeds.FX_SPREADS]
    bad[feeds.FX_SPREADS] = (
        sp.unionByName(sp.where(F.col("fecha") == day))
        .unionByName(sp.where(F.col("fecha") == day).withColumn("fecha", F.lit(None).cast("date")))
        .unionByName(sp.where(F.col("fecha") == day).withColumn("fecha", F.lit(dt.date(2026, 6, 30)))
                     .withColumn("spread_arg_pct", F.lit(None).cast("decimal(20,2)")))
    )
    clean = {(r["table_name"], r["check_name"], r["column_name"]): r["status"]
             for r in checks.quality_report(spark, tables).collect()}
    broken = {(r["table_name"], r["check_name"], r["column_name"]): r["status"]
              for r in checks.quality_report(spark, bad).collect()}
    assert len(broken) == 22
    assert [k for k, status in broken.items() if status == "pass"] == []
    assert sum(1 for s in clean.values() if s == "pass") == 21


def test_mart_plans_stay_in_the_jvm_and_partition_by_market(spark):
    raw = wx.raw_tables(spark)
    obs = marts.observations(
        staging.stage_bcra(raw["bcra_tipo_cambio"], with_position=True),
        staging.stage_dolarapi(raw["dolarapi"], with_position=True),
        staging.stage_banxico(raw["banxico"], with_position=True),
    )
    daily = marts.daily_rates(marts.latest_observations(obs), "2026-06-29")
    for df in (daily, marts.spread_anomalies(marts.spreads(daily)),
               marts.point_in_time_spreads(obs, "2026-06-20", "2026-06-29")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        assert "PythonUDF" not in plan
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and all("market" in line for line in windows)
