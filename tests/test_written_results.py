"""Jobs on the invented landing history, with results written out by hand."""

import datetime as dt

import pytest

from rateloom import jobs
from rateloom.plans import feeds
from rateloom.session import fresh_folder
from rateloom.sources.raw import RAW_SCHEMA, append_rows, table_path
from tests import worked_example as wx

AS_OF = "2026-06-29"


@pytest.fixture(scope="module")
def store(spark):
    root = fresh_folder(spark, "written-results")
    for source, raw in wx.raw_tables(spark).items():
        raw.write.parquet(table_path(root, feeds.RAW_TABLES[source]))
    return root


def _rows(df, *columns):
    return [tuple(None if v is None else str(v) for v in r) for r in df.select(*columns).collect()]


def test_feed_freshness(spark, store):
    found = jobs.feed_freshness(spark, store, as_of="2026-07-02")
    assert sorted(_rows(found, "feed", "files", "last_observation", "days_behind")) == [
        ("banxico", "2", "2026-06-29", "3"), ("bcra", "3", "2026-06-29", "3"),
        ("dolarapi", "5", "2026-06-29", "3")]


def test_lookback_window_includes_both_ends(spark, store):
    found = jobs.lookback_window(spark, store, as_of=AS_OF)
    assert sorted(_rows(found, "series", "fecha_local", "value")) == [
        ("SF46410", "2026-06-23", "17.3000"), ("SF60653", "2026-06-23", "17.2500"),
        ("SF60653", "2026-06-29", "17.5000"), ("bcra", "2026-06-22", "1010.1235"),
        ("bcra", "2026-06-29", "1020.0000"), ("blue", "2026-06-23", "1020.0000"),
        ("blue", "2026-06-29", "1530.0000"), ("tarjeta", "2026-06-29", "1326.0000")]


def test_series_filter_keeps_repeated_rows(spark, store):
    found = jobs.series_filter(spark, store)
    assert sorted(_rows(found, "id_serie", "fecha_local", "valor")) == [
        ("SF60653", "2026-06-17", "17.1000"), ("SF60653", "2026-06-23", "17.2500"),
        ("SF60653", "2026-06-23", "17.2500"), ("SF60653", "2026-06-29", "17.5000")]


def test_check_unique_counts_repeated_quotes(spark, store):
    assert _rows(jobs.check_unique(spark, store), "*") == [(wx.MARKET, "2026-06-19", "blue", "2")]


def test_lineage_tags(spark, store):
    found = jobs.lineage_tags(spark, store).groupBy("feed", "moneda", "fuente").count()
    assert sorted(_rows(found, "feed", "moneda", "fuente", "count")) == [
        ("banxico", "MXN", None, "5"), ("bcra", "ARS", "bcra_oficial_minorista", "6"),
        ("dolarapi", "ARS", None, "7")]


def test_newest_first_and_reports(spark, store):
    days = wx.EXPECTED[::-1]
    whole = [(wx.MARKET, d[0], d[1], d[2], d[3], *map(str, d[4:7])) for d in days]
    assert _rows(jobs.newest_first(spark, store, AS_OF), "*") == whole
    assert _rows(jobs.report_official_vs_blue(spark, store, AS_OF), "*") == [r[:4] for r in whole]
    assert _rows(jobs.report_mxn_fix(spark, store, AS_OF), "*") == [(*r[:2], r[4]) for r in whole]
    assert _rows(jobs.report_spread(spark, store, AS_OF), "*") == [
        (wx.MARKET, d[0], None if d[7] == "null" else d[7]) for d in days if d[7]]


def test_report_quality(spark, store):
    found = jobs.report_quality(spark, store, AS_OF).where("fecha >= '2026-06-22'").orderBy("fecha")
    assert _rows(found, "bcra_status", "blue_status", "mxn_status") == [
        ("real", "filled", "missing"), ("filled", "real", "real"), ("filled", "filled", "filled"),
        ("filled", "filled", "filled"), ("missing", "filled", "filled"),
        ("missing", "missing", "missing"), ("missing", "missing", "missing"), ("real", "real", "real")]


def test_uncastable_values_are_those_that_stop_strict_staging(spark, scratch_dir):
    bad = {  # made up for the test
        "bcra_tipo_cambio": '{"results":[{"idVariable":4.0,"detalle":[{"fecha":"2026-02-30","valor":1.50},'
                            '{"fecha":"2026-02-27","valor":"n/a"},{"fecha":"2026-02-28","valor":" n/a"},'
                            '{"fecha":null,"valor":123456789.10}]}]}',
        "dolarapi": '[{"compra":null,"venta":"1,5","fechaActualizacion":"today"},'
                    '{"compra":7,"venta":"1,5","fechaActualizacion":"2026-02-27T10:00:00Z"}]',
        "banxico": '{"bmx":{"series":[{"datos":[{"fecha":"27/02/2026","dato":"17.1"}]}]}}',
    }
    for source, payload in bad.items():
        raw = spark.createDataFrame([(1, "m1", "f.json", wx.LOAD_TIME, payload)],
                                    "id bigint, market string, source_file string, ingested_at timestamp, raw_payload string")
        raw.write.parquet(table_path(scratch_dir, feeds.RAW_TABLES[source]))
    found = jobs.uncastable_values(spark, scratch_dir)
    assert sorted(_rows(found, "feed", "field", "value_text", "n")) == [
        ("bcra", "fecha", "2026-02-30", "1"), ("bcra", "valor", " n/a", "1"),
        ("bcra", "valor", "123456789.10", "1"), ("bcra", "valor", "n/a", "1"),
        ("dolarapi", "fechaActualizacion", "today", "1"), ("dolarapi", "venta", "1,5", "2")]
    for stage, fails in ((jobs.stage_bcra, True), (jobs.stage_dolarapi, True), (jobs.stage_banxico, False)):
        if fails:
            with pytest.raises(Exception):
                stage(spark, scratch_dir, strict=True).collect()
        else:
            assert len(stage(spark, scratch_dir, strict=True).collect()) == 1


def test_files_are_reconciled_by_value(spark, scratch_dir):
    pairs = {  # file: landed content, loaded content
        "layout": ('{"a": 1.0, "b": [true, "\\u00e9"]}', '{"b":[true,"é"],"a":1}'),
        "exponent": ("[1e2, -0]", "[100, 0.0]"),
        "repeated key": ('{"a":1,"a":2}', '{"a":2}'),
        "array order": ("[1,2]", "[2,1]"),
        "text is no number": ('["1"]', "[1]"),
        "true is not one": ("[true]", "[1]"),
        "cut short": ('{"a":', '{"a":1}'),
        "new": ("{}", None), "new and cut short": ("{", None), "gone": (None, "{}"),
    }
    landed = spark.createDataFrame(
        [("m1", "dolarapi", f"{n}.json", c) for n, (c, _) in pairs.items() if c is not None],
        "market string, source string, file_name string, content string")
    landed.write.parquet(f"{scratch_dir}/landing_files.parquet")
    for source, table in feeds.RAW_TABLES.items():
        rows = [(i, "m1", f"{n}.json", wx.LOAD_TIME, p) for i, (n, (_, p)) in enumerate(pairs.items())
                if p is not None and source == "dolarapi"]
        rows += [(99, *r[1:4], "null") for r in rows]  # a name loaded twice
        spark.createDataFrame(rows, "id bigint, market string, source_file string, ingested_at timestamp, "
                                    "raw_payload string").write.parquet(table_path(scratch_dir, table))
    found = {r["source_file"][:-5]: r["status"] for r in jobs.landing_reconcile(spark, scratch_dir).collect()}
    assert found == {
        "layout": "same", "exponent": "same", "repeated key": "same", "array order": "changed",
        "text is no number": "changed", "true is not one": "changed", "cut short": "changed",
        "new": "pending", "new and cut short": "broken", "gone": "archived"}


def test_staging_views_equal_staging(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    jobs.publish_marts(spark, root, warehouse=scratch_dir)
    for name, stage in ((feeds.STG_BCRA, jobs.stage_bcra), (feeds.STG_DOLARAPI, jobs.stage_dolarapi),
                        (feeds.STG_BANXICO, jobs.stage_banxico)):
        view, staged = spark.table(name), stage(spark, root)
        assert view.schema == staged.schema
        assert view.exceptAll(staged).count() == staged.exceptAll(view).count() == 0


REPEATED_KEYS = {
    "raw_bcra_tipo_cambio": '{"results": [{"idVariable": 5, "detalle": [{"valor": 1, "fecha": "2026-06-01", "valor": 1.00005}], "idVariable": 4}]}',
    "raw_dolarapi_cotizaciones": '[{"casa": "x", "casa": "blue", "venta": "1030.5", "fechaActualizacion": "2026-06-02T01:30:00.000Z"}]',
    "raw_banxico_series": '{"bmx": {}, "bmx": {"series": [{"idSerie": "SF60653", "datos": [{"fecha": "1/6/2026", "dato": 17.00005}]}]}}',
    "raw_bcra_variables": "[]",
}


def test_warehouse_reads_the_same_with_any_settings(spark, scratch_dir):
    for table, payload in REPEATED_KEYS.items():
        rows = [(1, "m1", "a.json", wx.LOAD_TIME, payload), (2, "m1", "b.json", wx.LOAD_TIME, "[]")]
        append_rows(spark, spark.createDataFrame(rows, RAW_SCHEMA), scratch_dir, table)
    def build(*names):
        built = jobs.build_warehouse(spark, scratch_dir, *names, as_of="2026-06-03", warehouse=f"{scratch_dir}/wh")
        return {(r["namespace"], r["name"], r["kind"]): r["row_count"] for r in built.collect()}

    here = spark.catalog.currentDatabase()
    first = build("raw_a", "staged_a")
    assert first == (
        {("raw_a", t.removeprefix("raw_"), "table"): 2 for t in REPEATED_KEYS}
        | {("staged_a", n, "view"): 1 for n in (feeds.STG_BCRA, feeds.STG_DOLARAPI, feeds.STG_BANXICO)}
        | {("staged_a", n, "table"): 3 for n in (feeds.FX_DAILY_RATES, feeds.FX_SPREADS)})
    assert build("raw_a", "staged_a") == first
    build("raw_b", "staged_b")
    assert spark.catalog.currentDatabase() == here
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert _rows(other.table(f"staged_a.{feeds.STG_DOLARAPI}"), "casa", "venta", "fecha_local") == [
        ("blue", "1030.5000", "2026-06-02")]
    assert _rows(other.table(f"staged_a.{feeds.STG_BCRA}"), "id_variable", "valor") == [("4", "1.0001")]
