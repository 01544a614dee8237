"""Refreshing after missing or failed loads, and jobs on small raw tables with
results written out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rateloom import jobs
from rateloom.operators.quality import QualityGateError
from rateloom.plans import checks, feeds, marts, staging
from rateloom.sources.raw import RAW_SCHEMA, read_raw, table_path
from rateloom.streaming.refresh import refresh_after_ingest, refresh_despite
from tests import worked_example as wx


def _write(spark, root, source, *payloads, market="m1"):
    rows = [(i, market, f"file_{i}.json", wx.LOAD_TIME, p) for i, p in enumerate(payloads, 1)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(table_path(root, feeds.RAW_TABLES[source]))


def test_refresh_of_an_empty_store_gives_empty_marts_and_a_report(spark, tmp_path):
    report = jobs.refresh(spark, str(tmp_path / "store"), warehouse=str(tmp_path / "warehouse"))
    assert [r["failures"] for r in report.collect()] == [0] * 22
    assert spark.table(feeds.FX_SPREADS).count() == 0


def test_a_failed_load_is_raised_after_the_refresh(spark, tmp_path, monkeypatch):
    def lost(*_):
        raise OSError("landing folder lost")

    monkeypatch.setattr("rateloom.streaming.refresh.ingest_stream", lost)
    with pytest.raises(OSError, match="landing folder lost"):
        refresh_after_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "store"),
                             str(tmp_path / "ck"), warehouse=str(tmp_path / "wh"))
    assert list((tmp_path / "wh" / feeds.FX_SPREADS).glob("v=*/_SUCCESS"))


def test_a_failed_load_and_a_failed_check_are_raised_together(spark):
    gate = QualityGateError(None, ["a check"])

    def refresh():
        raise gate

    with pytest.raises(OSError) as raised:
        refresh_despite(OSError("load"), refresh)
    assert raised.value.__cause__ is gate
    with pytest.raises(QualityGateError):
        refresh_despite(None, refresh)


def test_checks_read_each_staged_feed_once(spark, tmp_path):
    for source, raw in wx.raw_tables(spark).items():
        raw.write.parquet(table_path(str(tmp_path), feeds.RAW_TABLES[source]))
    stagers = {feeds.STG_BCRA: ("bcra_tipo_cambio", staging.stage_bcra),
               feeds.STG_DOLARAPI: ("dolarapi", staging.stage_dolarapi),
               feeds.STG_BANXICO: ("banxico", staging.stage_banxico)}
    tables = {name: stage(read_raw(spark, str(tmp_path), source))
              for name, (source, stage) in stagers.items()}
    empty = "market string, fecha date, bcra_oficial decimal(12,4), dolar_blue decimal(12,4), spread_arg_pct decimal(20,2)"
    tables |= {name: spark.createDataFrame([], empty) for name in (feeds.FX_DAILY_RATES, feeds.FX_SPREADS)}
    staged = [c for c in checks.preset(tables) if c.table_name in stagers]
    assert len(staged) == 16
    assert len({id(c.violations) for c in staged}) == 3
    for counts in {id(c.violations): c.violations for c in staged}.values():
        assert counts._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1


def test_numbers_are_returned_as_written(spark, tmp_path):
    # Invented quotes: long fractions, an exponent, a string, a null, and elements that are no quotes.
    _write(spark, str(tmp_path), "dolarapi",
           '[{"venta": 1525.6600}, {"venta":12345678.5}, {"venta" : -1e3}, {"venta":" 1,5 "}, '
           '{"venta":null}, 7, {"nota":"\\"venta\\": 5.10", "compra": 1.50}]')
    got = jobs.json_text_values(spark, str(tmp_path)).orderBy("pos").collect()
    assert [r["venta_text"] for r in got] == ["1525.6600", "12345678.5", "-1e3", " 1,5 ", None, None, None]


def test_quote_candles_count_a_resent_quote_once(spark, tmp_path):
    def quote(hour, price, casa="blue"):
        return f'{{"casa":"{casa}","venta":{price},"fechaActualizacion":"2026-06-01T{hour}:00:00Z"}}'

    _write(spark, str(tmp_path), "dolarapi",
           f'[{quote("10", 5)},{quote("11", 9)},{quote("12", 2)}]',
           f'[{quote("12", 3)},{quote("13", "null")},{quote("09", 0, "Blue")}]')
    got = {r["casa"]: tuple(r)[3:] for r in jobs.quote_candles(spark, str(tmp_path)).collect()}
    assert got == {"blue": (5, 9, 3, 3, 3), "Blue": (0, 0, 0, 0, 1)}


def test_variable_history_keeps_the_last_load(spark, tmp_path):
    _write(spark, str(tmp_path), "bcra_variables",
           '{"results":[{"idVariable":1,"fecha":"2026-06-01","valor":1.00005,"descripcion":"Tasa "}]}',
           '[{"idVariable":1,"fecha":"2026-06-01","valor":null},{"idVariable":2,"fecha":"x","valor":"n/a"}]')
    got = jobs.variable_history(spark, str(tmp_path)).orderBy("id_variable").collect()
    assert [tuple(r) for r in got] == [
        ("m1", 1, dt.date(2026, 6, 1), None, None, None, 2), ("m1", 2, None, None, None, None, 2)]


def test_cross_rate_rounds_half_away_from_zero(spark):
    day = dt.date(2026, 6, 1)
    rows = [("m", day, Decimal("1.0001"), Decimal(2), False, True), ("m", day, Decimal(0), Decimal(3), False, False),
            ("m", day, Decimal(3), Decimal(0), False, False), ("m", day, None, Decimal(3), False, False)]
    daily = spark.createDataFrame(
        rows, "market string, fecha date, bcra_oficial decimal(12,4), mxn_fix decimal(12,4), "
              "bcra_is_filled boolean, mxn_is_filled boolean")
    got = [r["ars_per_mxn"] for r in marts.official_cross(daily).collect()]
    assert got == [Decimal("0.5001"), Decimal(0), None]


def test_a_zero_rate_delays_no_volatility(spark):
    prices = [1, 2, 0, 4, 8, 32]  # returns: 1 to 2, 4 to 8, 8 to 32
    rows = [("m", dt.date(2026, 6, i), Decimal(p), None, None, False, False, False)
            for i, p in enumerate(prices, 1)]
    daily = spark.createDataFrame(
        rows, "market string, fecha date, bcra_oficial decimal(12,4), dolar_blue decimal(12,4), "
              "mxn_fix decimal(12,4), bcra_is_filled boolean, dolar_blue_is_filled boolean, mxn_is_filled boolean")
    got = marts.rate_volatility(daily, window=2).orderBy("fecha").select(F.col("volatility").isNotNull()).collect()
    assert [r[0] for r in got] == [False, False, False, False, True, True]
