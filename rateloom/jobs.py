"""Ready-to-run jobs over a raw store.

Each job takes ``(spark, root)``, where ``root`` is a folder holding the four
raw tables as ``<table>.parquet`` (see :mod:`rateloom.sources.raw`), plus
keyword run parameters, and returns a DataFrame.  Jobs configure the session
first (:func:`rateloom.configure`).

Run parameters default to a reproducible replay: ``as_of`` defaults to
:data:`REPORT_AS_OF`, the close of the reporting period the jobs are set up
for, and ``calculated_at`` to the moment the job starts.  Pass
``as_of=None`` to run as of today.  Jobs that publish write to the session's
warehouse folder (``spark.sql.warehouse.dir``) unless ``warehouse`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.casts import to_rate
from rateloom.functions.clock import day_of, run_clock
from rateloom.functions.dates import parse_dmy_day, parse_instant, parse_iso_day
from rateloom.functions.json import (
    json_at,
    json_text,
    parse_payload,
    quote_numbers,
)
from rateloom.operators import analytics, fill, quality, series
from rateloom.operators.flatten import unnest
from rateloom.plans import (
    audit, checks, drift, feeds, history, incremental, intraday, marts, reports, staging, staging_views,
)
from rateloom.session import configure, materialize
from rateloom.sources import landing, publish
from rateloom.sources.raw import raw_scan as scan_raw_tables
from rateloom.sources.raw import copy_new_rows, read_raw, relation_sql, table_path
from rateloom.streaming.refresh import refresh_despite

#: Run date of the replay the jobs reproduce by default.
REPORT_AS_OF = "2026-06-30"
#: First day replayed by :func:`point_in_time_spreads`.
REPLAY_FROM = "2026-06-01"
#: Days kept by :func:`lookback_window`.
LOOKBACK_DAYS = 7
#: Name of the table of landed files (path, market, source, file_name,
#: modified_at, content) kept beside the raw tables.
LANDING_TABLE = "landing_files"

_FEED_SOURCES = {"bcra": "bcra_tipo_cambio", "dolarapi": "dolarapi", "banxico": "banxico"}
_STAGERS = {
    "bcra": staging.stage_bcra, "dolarapi": staging.stage_dolarapi, "banxico": staging.stage_banxico,
}


# -- shared building blocks -------------------------------------------------

def _as_of(as_of):
    return run_clock(as_of)[0] if as_of is None else as_of


def _raw(spark: SparkSession, root: str, source: str, missing_ok: bool = False) -> DataFrame:
    configure(spark)
    return read_raw(spark, root, source, missing_ok)


def _staged(
    spark: SparkSession, root: str, feed: str, with_position: bool = False, missing_ok: bool = False,
    since: int | None = None,
) -> DataFrame:
    raw = _raw(spark, root, _FEED_SOURCES[feed], missing_ok)
    if since is not None:
        raw = raw.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(since)))
    return _STAGERS[feed](raw, with_position=with_position)


def _observations(spark: SparkSession, root: str, since: int | None = None) -> DataFrame:
    """Observations of all payloads, or of those loaded from ``since`` on
    (microseconds)."""
    staged = [_staged(spark, root, f, with_position=True, since=since) for f in ("bcra", "dolarapi", "banxico")]
    return marts.observations(*staged)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_observations(_observations(spark, root))


def _daily_latest(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_observations(marts.daily_inputs(_observations(spark, root)))


def _daily(spark: SparkSession, root: str, as_of) -> DataFrame:
    return marts.daily_rates(_daily_latest(spark, root), _as_of(as_of))


def _spreads(spark: SparkSession, root: str, as_of, calculated_at=None) -> DataFrame:
    return marts.spreads(_daily(spark, root, as_of), calculated_at)


def _aligned(spark: SparkSession, root: str, as_of) -> DataFrame:
    return marts.aligned_series(_daily_latest(spark, root), _as_of(as_of))


def _landing_listing(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{LANDING_TABLE}.parquet")


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or spark.conf.get("spark.sql.warehouse.dir")


# -- staging and scalars ----------------------------------------------------

def stage_bcra(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """BCRA official-rate payloads as one typed row per detail element."""
    return staging.stage_bcra(_raw(spark, root, "bcra_tipo_cambio"), strict=strict)


def stage_dolarapi(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """DolarAPI snapshots as one typed row per quote."""
    return staging.stage_dolarapi(_raw(spark, root, "dolarapi"), strict=strict)


def stage_banxico(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Banxico payloads as one typed row per series and data point."""
    return staging.stage_banxico(_raw(spark, root, "banxico"), strict=strict)


def json_unnest(spark: SparkSession, root: str) -> DataFrame:
    """Each element of every DolarAPI payload's root array, as JSON text with
    its 0-based position."""
    raw = _raw(spark, root, "dolarapi").select(
        "market", F.col("id").alias("raw_id"), "source_file",
        parse_payload("raw_payload").alias("v"),
    )
    out = unnest(raw, "v", "$", "e", "pos")
    return out.select("market", "raw_id", "source_file", "pos", F.to_json("e").alias("element"))


def payload_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records in each raw payload of every source."""
    return audit.payload_counts({s: _raw(spark, root, s) for s in feeds.RAW_TABLES})


def lineage_tags(spark: SparkSession, root: str) -> DataFrame:
    """Lineage and constant tags of every staged row of the three feeds."""
    cols = ["market", "raw_id", "source_file", "ingested_at", "moneda"]
    out = None
    for feed in ("bcra", "dolarapi", "banxico"):
        st = _staged(spark, root, feed)
        fuente = F.col("fuente") if feed == "bcra" else F.lit(None).cast("string")
        part = st.select(F.lit(feed).alias("feed"), *cols, fuente.alias("fuente"))
        out = part if out is None else out.unionByName(part)
    return out


def json_path(spark: SparkSession, root: str) -> DataFrame:
    """``results[0]`` of each BCRA payload as JSON text, and its idVariable."""
    raw = _raw(spark, root, "bcra_tipo_cambio").select(
        "market", F.col("id").alias("raw_id"), parse_payload("raw_payload").alias("v")
    )
    return raw.select(
        "market", "raw_id",
        F.to_json(json_at("v", "$.results[0]")).alias("first_result"),
        F.try_variant_get("v", "$.results[0].idVariable", "int").alias("id_variable"),
    )


def json_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Each DolarAPI quote's ``venta`` as text, exactly as written."""
    quotes = _written(spark, root, "dolarapi", "venta")
    out = unnest(quotes, "v", "$", "e", "pos")
    return out.select("market", "raw_id", "pos", json_text("e", "$.venta").alias("venta_text"))


def _written(spark: SparkSession, root: str, source: str, *fields: str) -> DataFrame:
    """Payloads of ``source`` as VARIANT ``v``, the numbers of ``fields`` as text."""
    return _raw(spark, root, source).select(
        "market", F.col("id").alias("raw_id"),
        parse_payload(quote_numbers("raw_payload", *fields)).alias("v"))


def _rate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null rate leaf of the three feeds, as written."""
    b = unnest(_written(spark, root, "bcra_tipo_cambio", "valor"), "v", "$.results[0].detalle", "e")
    d = unnest(_written(spark, root, "dolarapi", "compra", "venta"), "v", "$", "e")
    s = unnest(_written(spark, root, "banxico", "dato"), "v", "$.bmx.series", "s")
    x = unnest(s, "s", "$.datos", "e")
    sides = F.array(json_text("e", "$.compra"), json_text("e", "$.venta"))
    texts = b.select(json_text("e", "$.valor").alias("t"))
    texts = texts.unionByName(d.select(F.explode(sides).alias("t")))
    texts = texts.unionByName(x.select(json_text("e", "$.dato").alias("t")))
    return texts.where(F.col("t").isNotNull())


def cast_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct rate text of the three feeds and its decimal(12,4)."""
    texts = _rate_texts(spark, root).distinct()
    return texts.select(F.col("t").alias("rate_text"), to_rate("t").alias("rate"))


def _detail_texts(spark: SparkSession, root: str, source: str, path_outer: str | None, path: str, field: str):
    raw = _raw(spark, root, source).select(parse_payload("raw_payload").alias("v"))
    if path_outer is not None:
        raw = unnest(raw, "v", path_outer, "s").select(F.col("s").alias("v"))
    out = unnest(raw, "v", path, "e").select(json_text("e", field).alias("t"))
    return out.where(F.col("t").isNotNull()).distinct()


def parse_iso_date(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct BCRA detail date text and its date."""
    raw = _raw(spark, root, "bcra_tipo_cambio").select(
        json_at(parse_payload("raw_payload"), "$.results[0]").alias("r")
    )
    t = unnest(raw, "r", "$.detalle", "e").select(json_text("e", "$.fecha").alias("t"))
    t = t.where(F.col("t").isNotNull()).distinct()
    return t.select(F.col("t").alias("fecha_text"), parse_iso_day("t").alias("fecha"))


def parse_dmy_date(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct Banxico data-point date text and its date."""
    t = _detail_texts(spark, root, "banxico", "$.bmx.series", "$.datos", "$.fecha")
    return t.select(F.col("t").alias("fecha_text"), parse_dmy_day("t").alias("fecha"))


def parse_instant_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct DolarAPI update-time text and its instant."""
    t = _detail_texts(spark, root, "dolarapi", None, "$", "$.fechaActualizacion")
    return t.select(F.col("t").alias("instant_text"), parse_instant("t").alias("instant"))


def close_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each BCRA observation day and its 18:00 Buenos Aires instant."""
    st = _staged(spark, root, "bcra").select("fecha_local", "fecha_utc")
    return st.where(F.col("fecha_local").isNotNull()).distinct()


def midnight_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Each Banxico observation day and its Mexico City midnight instant."""
    st = _staged(spark, root, "banxico").select("fecha_local", "fecha_utc")
    return st.where(F.col("fecha_local").isNotNull()).distinct()


def instant_to_day(spark: SparkSession, root: str) -> DataFrame:
    """Each quote update instant with its UTC and Buenos Aires days."""
    st = _staged(spark, root, "dolarapi").select("fecha_utc").where(F.col("fecha_utc").isNotNull())
    return st.distinct().select(
        "fecha_utc", day_of("fecha_utc").alias("day_utc"),
        day_of("fecha_utc", feeds.BCRA_TZ).alias("day_local"),
    )


def run_clock_per_market(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, calculated_at=None
) -> DataFrame:
    """The run date and timestamp the marts were built with, per market,
    with the spreads mart's first and last day."""
    day, stamp = run_clock(_as_of(as_of), calculated_at)
    sp = _spreads(spark, root, as_of, calculated_at)
    return sp.groupBy("market").agg(
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
    ).select("market", day.alias("as_of"), stamp.alias("calculated_at"), "first_day", "last_day", "days")


# -- series ------------------------------------------------------------------

def series_filter(spark: SparkSession, root: str, ids=(feeds.FIX_SERIES,)) -> DataFrame:
    """The staged Banxico rows of the chosen series only."""
    return series.select_series(_staged(spark, root, "banxico"), "id_serie", ids)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The most recently loaded version of every observation of every feed."""
    return _latest(spark, root)


def lookback_window(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Latest observations of the last ``days`` days up to ``as_of``."""
    return series.lookback(_latest(spark, root), "fecha_local", _as_of(as_of), days)


def pivot_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Latest DolarAPI sell prices, one row per market and day, one column
    per casa."""
    return marts.quotes_wide(_latest(spark, root))


def series_start(spark: SparkSession, root: str) -> DataFrame:
    """Each market's earliest observation day per feed."""
    obs = _observations(spark, root)
    return series.series_start(obs, "fecha_local", ["market", "feed"]).select(
        "market", "feed", "first_day"
    )


def date_spine(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each market's daily calendar from its first BCRA day to ``as_of``."""
    return marts.calendar(_daily_latest(spark, root), _as_of(as_of))


def align_series(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The calendar with each day's latest official rate, blue and official
    quotes and FIX, unfilled."""
    return _aligned(spark, root, as_of)


def _per_series(spark, root, as_of, make_col, out_name, out_type=None) -> DataFrame:
    aligned = _aligned(spark, root, as_of)
    keys = list(feeds.KEYS)
    cols = {s: make_col(s, keys) for s in marts.FILLED_SERIES}
    wide = aligned.select(*keys, "fecha", *[c.alias(s) for s, c in cols.items()])
    long = wide.unpivot([*keys, "fecha"], list(marts.FILLED_SERIES), "series", out_name)
    return long.withColumn(out_name, F.col(out_name).cast(out_type)) if out_type else long


def island_id(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Island number of every market, day and series."""
    return _per_series(spark, root, as_of,
                       lambda s, k: fill.island_id(s, "fecha", k), "island", "bigint")


def carry_last(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Last known value of every market, day and series, without a limit."""
    return _per_series(spark, root, as_of, lambda s, k: fill.carry_last(s, "fecha", k), "value")


def gap_age(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Days since the last real value of every market, day and series."""
    return _per_series(spark, root, as_of, lambda s, k: fill.gap_age(s, "fecha", k), "age")


def staleness_cap(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, limit: int = feeds.FILL_LIMIT
) -> DataFrame:
    """The carried value of every market, day and series, null past
    ``limit`` days."""
    def capped(s, k):
        return fill.cap_stale(fill.carry_last(s, "fecha", k), fill.gap_age(s, "fecha", k), limit)
    return _per_series(spark, root, as_of, capped, "value")


def fill_flags(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, limit: int = feeds.FILL_LIMIT
) -> DataFrame:
    """The fill flag of every market, day and series."""
    def flag(s, k):
        return fill.fill_flag(F.col(s), fill.gap_age(s, "fecha", k), limit)
    return _per_series(spark, root, as_of, flag, "is_filled")


def forward_fill(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, limit: int = feeds.FILL_LIMIT
) -> DataFrame:
    """Every casa's daily sell price carried at most ``limit`` days, long."""
    wide = marts.quote_fill(_latest(spark, root), _as_of(as_of), limit=limit)
    return marts.casas_long(wide, feeds.KEYS).select("market", "fecha", "casa", "venta", "is_filled")


# -- marts -------------------------------------------------------------------

def daily_rates(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Build the daily-rates mart, replace its published table in full and
    return the published rows."""
    path = publish.publish_table(spark, _daily(spark, root, as_of), _warehouse(spark, warehouse),
                                 feeds.FX_DAILY_RATES)
    return spark.read.parquet(path)


def build_spreads(spark: SparkSession, root: str, as_of=REPORT_AS_OF, calculated_at=None) -> DataFrame:
    """The spreads mart, built lazily and not published: each market-day's
    premium of the blue over the official rate, with the fill flags."""
    return _spreads(spark, root, as_of, calculated_at)


def spreads(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, calculated_at=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Build the spreads mart, replace its published table in full and
    return the published rows."""
    path = publish.publish_table(spark, _spreads(spark, root, as_of, calculated_at),
                                 _warehouse(spark, warehouse), feeds.FX_SPREADS)
    return spark.read.parquet(path)


def any_present(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Daily rows with an official ARS or an MXN rate."""
    return series.any_present(_daily(spark, root, as_of), ["bcra_oficial", "mxn_fix"])


def spread_pct(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """DolarAPI's official quote over the BCRA official rate, unfilled."""
    from rateloom.functions.arith import spread_pct as pct

    a = _aligned(spark, root, as_of)
    return a.select("market", "fecha", pct("dolar_oficial_dapi", "bcra_oficial").alias("spread_pct"))


def series_stats(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per market: count, mean and sample deviation of its daily spreads."""
    return marts.spread_stats(_spreads(spark, root, as_of))


def attach_stats(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every spread row with its market's statistics and two-sigma bounds."""
    return marts.spreads_with_stats(_spreads(spark, root, as_of))


def spread_anomalies(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Days whose spread lies outside its market's two-sigma band."""
    return marts.spread_anomalies(_spreads(spark, root, as_of))


def outside_band(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, k: float = feeds.SIGMA_K
) -> DataFrame:
    """MXN FIX days (filled ones included) strictly outside their market's
    mean plus or minus ``k`` sample standard deviations."""
    daily = _daily(spark, root, as_of).where(F.col("mxn_fix").isNotNull())
    band = analytics.with_stats(daily, "mxn_fix", feeds.KEYS, k)
    return analytics.outside_band(band, "mxn_fix").select("market", "fecha", "mxn_fix", "media", "sigma")


def newest_first(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The daily-rates mart, newest day first within each market."""
    return analytics.newest_first(_daily(spark, root, as_of), "fecha", feeds.KEYS)


def report_official_vs_blue(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dashboard: official and blue rates on one timeline."""
    return reports.official_vs_blue(_daily(spark, root, as_of))


def report_spread(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dashboard: daily spread series."""
    return reports.spread_history(_spreads(spark, root, as_of))


def report_mxn_fix(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dashboard: MXN FIX series."""
    return reports.fix_history(_daily(spark, root, as_of))


def report_quality(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Dashboard: real, filled or missing, per market, day and source."""
    return reports.quality_summary(_daily(spark, root, as_of))


def casa_spreads(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every casa's premium over the official rate, both sides carried at
    most three days."""
    end = _as_of(as_of)
    # Both the daily rates and the quote fill read the latest observations.
    latest = materialize(spark, _latest(spark, root))
    daily = marts.daily_rates(marts.daily_inputs(latest), end)
    return marts.casa_spreads(daily, marts.quote_fill(latest, end))


def rate_volatility(spark: SparkSession, root: str, as_of=REPORT_AS_OF, window: int = 20) -> DataFrame:
    """Rolling volatility of the official, blue and FIX rates: log returns
    between real daily values and their ``window``-return sample deviation."""
    return marts.rate_volatility(_daily(spark, root, as_of), window)


def mxn_interbank_spread(spark: SparkSession, root: str) -> DataFrame:
    """The 48-hour interbank rate's premium over the FIX, per market and day."""
    return marts.mxn_interbank_spread(_latest(spark, root))


def point_in_time_spreads(
    spark: SparkSession, root: str, first_day=REPLAY_FROM, last_day=REPORT_AS_OF
) -> DataFrame:
    """The spreads mart as built at the end of each day of a replay period."""
    return marts.point_in_time_spreads(_observations(spark, root), first_day, last_day)


def fix_vs_official_cross(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Pesos per Mexican peso implied by the two official dollar rates."""
    official = _observations(spark, root).where(F.col("feed") != "dolarapi")
    latest = marts.latest_observations(marts.daily_inputs(official))
    return marts.official_cross(marts.daily_rates(latest, _as_of(as_of)))


def quote_candles(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close of each day's quotes, per market and casa."""
    return marts.quote_candles(_quotes(spark, root))


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return intraday.current_quotes(_staged(spark, root, "dolarapi", with_position=True))


def _official(spark: SparkSession, root: str) -> DataFrame:
    """The latest official rates, with the variable each was read from."""
    staged = _staged(spark, root, "bcra", with_position=True)
    return series.latest(staged, ["market", "fecha_local"], ("ingested_at", "source_file", "pos"))


def spreads_at_close(spark: SparkSession, root: str) -> DataFrame:
    """Every casa's premium over each official rate at the moment the official
    market closed."""
    official = _official(spark, root).withColumnRenamed("valor", "value")
    return intraday.spreads_at_close(official, materialize(spark, _quotes(spark, root).select(
        "market", "casa", "fecha_utc", "venta")))


def quote_bands(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quartiles of each casa's quotes, and how many lie far outside."""
    return intraday.quote_bands(materialize(spark, _quotes(spark, root).select(
        "market", "casa", "fecha_local", "venta")))


def casa_arbitrage(spark: SparkSession, root: str) -> DataFrame:
    """Days on which dollars could be bought at one casa and sold dearer at another."""
    quotes = _staged(spark, root, "dolarapi", with_position=True)
    return intraday.casa_arbitrage(series.latest(
        quotes, ["market", "fecha_local", "casa"], ("ingested_at", "source_file", "pos")))


def official_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """The official rate of each day against the central bank's own catalog."""
    return audit.official_rate_check(_official(spark, root), variable_history(spark, root))


def spread_regimes(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Periods in which a market's spread kept a level of its own."""
    return history.spread_regimes(_spreads(spark, root, as_of))


def monthly_rates(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Monthly average and closing rates, with the change since the month before."""
    return history.monthly_rates(rate_volatility(spark, root, as_of))


def return_shift(spark: SparkSession, root: str, first_day=REPLAY_FROM, last_day=REPORT_AS_OF) -> DataFrame:
    """Whether last month's daily returns are distributed otherwise than before."""
    return history.return_shift(rate_volatility(spark, root, last_day), first_day, last_day)


def variable_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily history of the central bank's monetary variables."""
    return marts.variable_history(staging.stage_variables(_raw(spark, root, "bcra_variables")))


# -- audit -------------------------------------------------------------------

def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Observations loaded more than once, with their revision history."""
    return audit.revision_audit(_observations(spark, root))


def feed_freshness(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per market and feed: files loaded, last load and lag of observations."""
    raw = {f: _raw(spark, root, s) for f, s in _FEED_SOURCES.items()}
    staged = {f: _staged(spark, root, f) for f in _FEED_SOURCES}
    return audit.feed_freshness(raw, staged, _as_of(as_of))


def late_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per market and source: files loaded more than a day after their poll."""
    return audit.late_loads({s: _raw(spark, root, s) for s in feeds.RAW_TABLES})


def uncastable_values(spark: SparkSession, root: str) -> DataFrame:
    """Every number, date and instant that would stop strict staging."""
    return audit.uncastable_values({f: _raw(spark, root, s) for f, s in _FEED_SOURCES.items()})


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the payloads that appear, vanish or change type between weeks."""
    weekly = drift.weekly_fields({source: _raw(spark, root, source) for source in feeds.RAW_TABLES})
    return drift.payload_drift(materialize(spark, weekly))


def landing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file against its raw row: same, changed, pending, broken
    or archived."""
    files = _considered(spark, root).where(F.col("source").isin(list(feeds.RAW_TABLES)))
    return audit.reconcile(landing.validate(files), {s: _raw(spark, root, s) for s in feeds.RAW_TABLES})


def raw_scan(spark: SparkSession, root: str) -> DataFrame:
    """The full raw history of all four sources."""
    configure(spark)
    return scan_raw_tables(spark, root)


# -- checks ------------------------------------------------------------------

def _check_tables(spark: SparkSession, root: str, as_of, calculated_at=None) -> dict[str, DataFrame]:
    # Six checks read the daily mart (directly or through spreads), which is
    # built through deduplication, joins and windows: materialise it once.
    daily = materialize(spark, _daily(spark, root, as_of))
    return {
        feeds.STG_BCRA: stage_bcra(spark, root),
        feeds.STG_DOLARAPI: stage_dolarapi(spark, root),
        feeds.STG_BANXICO: stage_banxico(spark, root),
        feeds.FX_DAILY_RATES: daily,
        feeds.FX_SPREADS: marts.spreads(daily, calculated_at),
    }


def check_not_null(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Null counts of required columns, per check and market."""
    return checks.not_null_by_market(_check_tables(spark, root, as_of))


def check_not_null_where(spark: SparkSession, root: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Spread rows missing a spread although both rates exist."""
    return checks.missing_spreads(_spreads(spark, root, as_of)).select(
        "market", "fecha", "bcra_oficial", "dolar_blue"
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated DolarAPI quotes per market, day and casa in staging."""
    return quality.unique_violations(stage_dolarapi(spark, root), ["market", "fecha_local", "casa"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged values outside the accepted lists, with their counts."""
    st = {
        feeds.STG_BCRA: stage_bcra(spark, root),
        feeds.STG_DOLARAPI: stage_dolarapi(spark, root),
        feeds.STG_BANXICO: stage_banxico(spark, root),
    }
    return checks.accepted_values(st)


def quality_checks(spark: SparkSession, root: str, as_of=REPORT_AS_OF, calculated_at=None) -> DataFrame:
    """The 22-check report over staging and marts."""
    return checks.quality_report(spark, _check_tables(spark, root, as_of, calculated_at))


def refresh(
    spark: SparkSession,
    root: str,
    as_of=REPORT_AS_OF,
    calculated_at=None,
    warehouse: str | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Rebuild staging and both marts from all raw rows, publish them, then
    check the published data and return the report.

    With ``fail_on_error`` a failed error check raises
    :class:`rateloom.operators.quality.QualityGateError` after the report is
    complete (the marts stay published, warnings are in the report)."""
    published = publish_all(spark, root, as_of, calculated_at, _warehouse(spark, warehouse))
    report = checks.quality_report(spark, {name: spark.table(name) for name in published})
    return quality.gate(report) if fail_on_error else report


def publish_all(
    spark: SparkSession, root: str, as_of, calculated_at, warehouse: str, namespace: str | None = None
) -> dict[str, str]:
    """Publish the staging views and both marts in ``namespace`` (the session's
    current one by default); returns the kind of each object by its name.  A raw
    table that no load has made yet is empty."""
    configure(spark)
    staged = {f: _staged(spark, root, f, with_position=True, missing_ok=True) for f in _STAGERS}
    place = f"{namespace}." if namespace else ""
    views = {
        place + feeds.STG_BCRA: ("bcra_tipo_cambio", staging_views.STAGE_BCRA_SQL),
        place + feeds.STG_DOLARAPI: ("dolarapi", staging_views.STAGE_DOLARAPI_SQL),
        place + feeds.STG_BANXICO: ("banxico", staging_views.STAGE_BANXICO_SQL),
    }
    for name, (source, statement) in views.items():
        raw = relation_sql(spark, root, feeds.RAW_TABLES[source])
        publish.publish_view(spark, name, statement.replace(":raw", raw))
    latest = marts.latest_observations(marts.daily_inputs(marts.observations(**staged)))
    daily, spreads = place + feeds.FX_DAILY_RATES, place + feeds.FX_SPREADS
    publish.publish_table(spark, marts.daily_rates(latest, _as_of(as_of)), warehouse, daily)
    publish.publish_table(spark, marts.spreads(spark.table(daily), calculated_at), warehouse, spreads)
    return dict.fromkeys(views, "view") | dict.fromkeys((daily, spreads), "table")


def build_warehouse(
    spark: SparkSession, root: str, raw_namespace: str = "raw", namespace: str = "staging",
    as_of=REPORT_AS_OF, calculated_at=None, warehouse: str | None = None,
) -> DataFrame:
    """Build the warehouse in two namespaces, which are created if missing: copies
    of the raw tables in ``raw_namespace``, the staged feeds and marts in
    ``namespace``.  One row per object, with its rows as a session with default
    settings reads them.

    A raw row already in the warehouse is not copied again.  Warehouses under
    other namespaces are left as they are."""
    configure(spark)
    warehouse = _warehouse(spark, warehouse)
    store = f"{warehouse.rstrip('/')}/{raw_namespace}"
    for name in (raw_namespace, namespace):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")
    objects = {}
    for table in feeds.RAW_TABLES.values():
        copy_new_rows(spark, root, store, table)
        name = f"{raw_namespace}.{table.removeprefix('raw_')}"
        publish.register_table(spark, name, table_path(store, table))
        objects[name] = "table"
    objects |= publish_all(spark, store, as_of, calculated_at, warehouse, namespace)
    reader = spark.newSession()
    rows = [(*name.split("."), kind, reader.table(name).count()) for name, kind in objects.items()]
    return spark.createDataFrame(rows, "namespace string, name string, kind string, row_count bigint")


def publish_marts(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, calculated_at=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish staging views and both marts; one row per published object."""
    published = publish_all(spark, root, as_of, calculated_at, _warehouse(spark, warehouse))
    rows = [(name, kind, spark.table(name).count()) for name, kind in published.items()]
    return spark.createDataFrame(rows, "name string, kind string, row_count bigint")


def fx_refresh(
    spark: SparkSession, root: str, as_of=REPORT_AS_OF, calculated_at=None,
    warehouse: str | None = None, fail_on_error: bool = False,
) -> DataFrame:
    """The refresh step of a scheduled run, returning its check report; by
    default the report is returned even when error checks failed."""
    try:
        return refresh(spark, root, as_of, calculated_at, warehouse, fail_on_error=True)
    except quality.QualityGateError as failed:
        if fail_on_error:
            raise
        return failed.report


# -- landing -----------------------------------------------------------------

def _considered(spark: SparkSession, root: str) -> DataFrame:
    listing = _landing_listing(spark, root)
    return listing.where(F.col("file_name").endswith(".json"))


def source_routing(spark: SparkSession, root: str) -> DataFrame:
    """Each landed ``.json`` file with its raw table, or none."""
    r = landing.route(_considered(spark, root))
    return r.select("market", "source", F.col("file_name").alias("source_file"), "target", "accepted")


def raw_validate(spark: SparkSession, root: str) -> DataFrame:
    """Each landed ``.json`` file of the four sources, valid or with a reason."""
    files = _considered(spark, root).where(F.col("source").isin(list(feeds.RAW_TABLES)))
    v = landing.validate(files)
    return v.select("market", "source", F.col("file_name").alias("source_file"), "valid", "reason")


def raw_envelope(spark: SparkSession, root: str, ingested_at=None) -> DataFrame:
    """Routed, valid landed files wrapped in the raw envelope, with ids
    above those of the raw tables."""
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    files = landing.validate(landing.route(_considered(spark, root)))
    ok = files.where(F.col("accepted") & F.col("valid"))
    return landing.to_raw(ok, stamp, landing.id_offsets(spark, root))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per market and source folder: files a load would insert, skip or
    reject, judged against the raw tables as they stand."""
    outcomes = landing.classify(_considered(spark, root), landing.existing_keys(spark, root))
    return landing.load_report(outcomes.withColumnRenamed("file_name", "source_file"))


def refresh_changed(
    spark: SparkSession, store: str, as_of=REPORT_AS_OF, calculated_at=None, warehouse: str | None = None,
) -> DataFrame:
    """Bring the published spreads mart up to date with the raw store and return
    only its days that were added, changed or removed.

    Payloads loaded since the last run are parsed and merged into the kept latest
    observations (:mod:`rateloom.plans.incremental`); only markets with a changed
    observation are rebuilt, or all, from the kept observations, when ``as_of``
    has moved.  The first run builds everything.  Load times must not fall from
    one load to the next.  The mart is published before the observations, so a
    run that fails in between is made up for by the next one.
    """
    configure(spark)
    warehouse = _warehouse(spark, warehouse)
    end, touched = F.lit(_as_of(as_of)).cast("date"), None
    state = publish.read_published(spark, warehouse, feeds.LATEST_OBSERVATIONS, missing_ok=True)
    before = publish.read_published(spark, warehouse, feeds.FX_SPREADS, missing_ok=True)
    if state is None or before is None:
        read = kept = materialize(spark, incremental.kept_observations(_observations(spark, store)))
    else:
        since, moved = state.agg(F.max(F.unix_micros("ingested_at")), F.max(F.col(incremental.AS_OF) != end)).first()
        new = materialize(spark, incremental.kept_observations(_observations(spark, store, since)))
        kept, won = incremental.merge_observations(state.drop(incremental.AS_OF), new)
        touched = None if moved else materialize(spark, incremental.changed_markets(won))
        read = kept if moved else kept.join(touched, feeds.MARKET, "left_semi")
    after = materialize(spark, marts.spreads(marts.daily_rates(read, end), calculated_at))
    mart, old = after, after.limit(0) if before is None else before
    if touched is not None:
        mart = before.join(touched, feeds.MARKET, "left_anti").unionByName(after)
        old = before.join(touched, feeds.MARKET, "left_semi")
    publish.publish_table(spark, mart, warehouse, feeds.FX_SPREADS)
    publish.publish_table(spark, kept.withColumn(incremental.AS_OF, end), warehouse, feeds.LATEST_OBSERVATIONS)
    return marts.spread_changes(old, after)


def incremental_refresh(
    spark: SparkSession,
    store: str,
    files: DataFrame,
    ingested_at,
    as_of=REPORT_AS_OF,
    calculated_at=None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load a landing listing exactly once, then :func:`refresh_changed`."""
    landing.ingest_batch(spark, files, store, ingested_at)
    return refresh_changed(spark, store, as_of, calculated_at, warehouse)


def scheduled_run(
    spark: SparkSession,
    store: str,
    files: DataFrame,
    ingested_at,
    as_of=REPORT_AS_OF,
    calculated_at=None,
    warehouse: str | None = None,
    report_path: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """One scheduled run: load a landing listing into the raw store exactly
    once (writing the per-file load report to ``report_path`` when given),
    then refresh, publish and check, whatever the load's outcome.  Returns
    the check report; with ``fail_on_error`` a failed error check raises
    after the report (published marts stay published)."""
    configure(spark)
    failure = None
    try:
        outcomes = landing.ingest_batch(spark, files, store, ingested_at)
        if report_path:
            outcomes.write.mode("append").parquet(report_path)
    except Exception as exc:  # the marts are rebuilt from what was loaded before
        failure = exc
    return refresh_despite(
        failure, lambda: fx_refresh(spark, store, as_of, calculated_at, warehouse, fail_on_error))
