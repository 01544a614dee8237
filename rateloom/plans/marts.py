"""Latest observations, the daily calendar, the daily-rates and spreads marts
and the analytics built on them.

The plan, per market:

1. ``observations``: the three staged feeds as one long frame
   ``(feed, market, series, fecha_local, value)`` plus lineage and load order.
2. ``latest_observations``: the most recently loaded version of every
   observation (one shuffle on the observation key; partial top-1 before it).
3. ``aligned_series``: the calendar from the first BCRA day to ``as_of``, with
   the four daily series pivoted onto it (one aggregate and one join, both on
   ``(market, day)``).
4. ``daily_rates``: capped forward fill with flags (one window per market).
5. ``spreads`` and ``spread_anomalies``: narrow projections and a per-market
   aggregate.

After step 2 a market holds at most one row per series and day, so the
per-market window in step 4 is bounded by the calendar's length, however many
raw rows the market had.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.functions.arith import spread_pct
from rateloom.functions.clock import run_clock
from rateloom.operators.analytics import outside_band, series_stats, with_stats
from rateloom.operators.fill import forward_fill
from rateloom.operators.series import (
    any_present,
    date_spine,
    densify,
    latest,
    pivot_series,
    series_start,
)
from rateloom.plans import feeds

#: Columns of :func:`latest_observations`.
LATEST_COLUMNS = (
    "feed", "market", "series", "fecha_local", "value", "raw_id", "source_file", "ingested_at",
)
#: Observation key, within which the load order decides.
OBS_KEY = ("feed", "market", "series", "fecha_local")
#: Load order: the latest load wins, then the greater file name, then the
#: later position in the payload.
LOAD_ORDER = ("ingested_at", "source_file", "series_pos", "pos")

DAILY_COLUMNS = (
    "fecha", "bcra_oficial", "dolar_blue", "mxn_fix",
    "bcra_is_filled", "dolar_blue_is_filled", "mxn_is_filled",
)
SPREAD_COLUMNS = (
    "fecha", "bcra_oficial", "dolar_blue", "spread_arg_pct", "mxn_fix",
    "bcra_is_filled", "dolar_blue_is_filled", "mxn_is_filled", "calculated_at",
)
ANOMALY_COLUMNS = (
    "fecha", "spread_arg_pct", "media", "sigma", "upper_bound", "lower_bound",
)

#: Daily series of the marts, as (feed, series) -> column of the aligned frame.
DAILY_SERIES = {
    ("bcra", "bcra"): "bcra_oficial",
    ("dolarapi", "blue"): "dolar_blue",
    ("dolarapi", "oficial"): "dolar_oficial_dapi",
    ("banxico", feeds.FIX_SERIES): "mxn_fix",
}
FILLED_SERIES = ("bcra_oficial", "dolar_blue", "mxn_fix")
FLAG_NAMES = {
    "bcra_oficial": "bcra_is_filled",
    "dolar_blue": "dolar_blue_is_filled",
    "mxn_fix": "mxn_is_filled",
}


def observations(bcra: DataFrame, dolarapi: DataFrame, banxico: DataFrame) -> DataFrame:
    """The staged feeds (staged ``with_position=True``) as one long frame."""
    zero = F.lit(0)
    b = bcra.select(
        F.lit("bcra").alias("feed"), "market", F.lit("bcra").alias("series"), "fecha_local",
        F.col("valor").alias("value"), "raw_id", "source_file", "ingested_at",
        zero.alias("series_pos"), "pos",
    )
    d = dolarapi.select(
        F.lit("dolarapi").alias("feed"), "market", F.col("casa").alias("series"), "fecha_local",
        F.col("venta").alias("value"), "raw_id", "source_file", "ingested_at",
        zero.alias("series_pos"), "pos",
    )
    x = banxico.select(
        F.lit("banxico").alias("feed"), "market", F.col("id_serie").alias("series"),
        "fecha_local", F.col("valor").alias("value"), "raw_id", "source_file", "ingested_at",
        "series_pos", "pos",
    )
    return b.unionByName(d).unionByName(x)


def latest_observations(obs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The most recently loaded version of every observation.

    ``keys`` are extra key columns of ``obs`` in front of the observation key
    (for example a replay date).  Load order alone decides; a later null
    replaces an earlier value; null key parts form their own group.
    """
    kept = latest(obs, [*keys, *OBS_KEY], LOAD_ORDER)
    return kept.select(*keys, *LATEST_COLUMNS)


def daily_inputs(obs: DataFrame) -> DataFrame:
    """Only the observations the daily marts read, filtered before the
    deduplication so less data reaches its shuffle: every BCRA row, the blue
    and official quotes and the FIX series."""
    cond = F.col("feed") == "bcra"
    cond = cond | ((F.col("feed") == "dolarapi") & F.col("series").isin("blue", "oficial"))
    cond = cond | ((F.col("feed") == "banxico") & (F.col("series") == feeds.FIX_SERIES))
    return obs.where(cond)


def quotes_wide(latest_obs: DataFrame, keys: Sequence[str] = feeds.KEYS) -> DataFrame:
    """Latest DolarAPI quotes from long to wide: one row per key and day with
    any quote (unknown or null casas included) and ``venta_<casa>`` for the
    seven casas, matched exactly."""
    q = latest_obs.where((F.col("feed") == "dolarapi") & F.col("fecha_local").isNotNull())
    mapping = {c: f"venta_{c}" for c in feeds.CASAS}
    return pivot_series(q, [*keys, "fecha_local"], "series", "value", mapping)


def calendar_anchor(latest_obs: DataFrame, keys: Sequence[str] = feeds.KEYS) -> DataFrame:
    """Each key's first BCRA day (``first_day``), where its calendar starts."""
    return series_start(latest_obs.where(F.col("feed") == "bcra"), "fecha_local", keys)


def calendar(
    latest_obs: DataFrame,
    as_of: Column | dt.date | str,
    keys: Sequence[str] = feeds.KEYS,
) -> DataFrame:
    """Every day from each key's first BCRA day to ``as_of`` inclusive."""
    return date_spine(calendar_anchor(latest_obs, keys), "first_day", as_of, keys)


def aligned_series(
    latest_obs: DataFrame,
    as_of: Column | dt.date | str,
    keys: Sequence[str] = feeds.KEYS,
) -> DataFrame:
    """The calendar with the day's latest BCRA rate, blue and official quotes
    and FIX; nothing filled.

    The four series are pivoted with one aggregate on ``(key, day)``, which
    also records whether the day has a BCRA row; :func:`densify` then fills
    in the calendar from the first BCRA day without a join.  So each feed is
    parsed and deduplicated once, and the fill that follows reuses the
    calendar's partitioning.
    """
    label = F.concat_ws(":", "feed", "series")
    mapping = {f"{f}:{s}": out for (f, s), out in DAILY_SERIES.items()}
    src = latest_obs.withColumn("__label", label).where(
        F.col("__label").isin(list(mapping)) & F.col("fecha_local").isNotNull()
    )
    aggs = [
        F.max(F.when(F.col("__label") == F.lit(lab), F.col("value"))).alias(out)
        for lab, out in mapping.items()
    ]
    wide = src.groupBy(*keys, "fecha_local").agg(
        *aggs, F.max(F.col("feed") == "bcra").alias("__has_bcra")
    )
    values = list(DAILY_SERIES.values())
    return densify(wide, "fecha_local", keys, as_of, values, starts_when=F.col("__has_bcra"))


def daily_rates(
    latest_obs: DataFrame,
    as_of: Column | dt.date | str,
    keys: Sequence[str] = feeds.KEYS,
    limit: int = feeds.FILL_LIMIT,
) -> DataFrame:
    """The daily-rates mart: each key's calendar with the official, blue and
    FIX rates carried at most ``limit`` days, and a fill flag per rate."""
    aligned = aligned_series(latest_obs, as_of, keys).drop("dolar_oficial_dapi")
    filled = forward_fill(
        aligned, FILLED_SERIES, "fecha", keys, limit=limit,
        flag_leading=True, flag_names=FLAG_NAMES,
    )
    return filled.select(*keys, *DAILY_COLUMNS)


def spreads(
    daily: DataFrame,
    calculated_at: dt.datetime | str | None = None,
    keys: Sequence[str] = feeds.KEYS,
) -> DataFrame:
    """The spreads mart: days with an official ARS or an MXN rate, the
    blue-over-official premium on filled values, and the run's timestamp."""
    _, stamp = run_clock(None, calculated_at)
    rates = any_present(daily, ["bcra_oficial", "mxn_fix"])
    out = rates.withColumn("spread_arg_pct", spread_pct("dolar_blue", "bcra_oficial"))
    out = out.withColumn("calculated_at", stamp)
    return out.select(*keys, *SPREAD_COLUMNS)


def spread_changes(before: DataFrame, after: DataFrame, keys: Sequence[str] = feeds.KEYS) -> DataFrame:
    """Days on which two builds of the spreads mart differ in more than their
    time of calculation: the ``change`` (added, removed or changed), the new
    values, and the spread before."""
    key = [*keys, "fecha"]
    values = [c for c in SPREAD_COLUMNS if c not in ("fecha", "calculated_at")]
    both = before.select(*key, F.struct(*values).alias("old")).join(
        after.select(*key, F.struct(*values).alias("new")), key, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key, change.alias("change"), *(F.col(f"new.{c}") for c in values),
        F.col("old.spread_arg_pct").alias("previous_spread_pct"))


def spread_stats(spreads_df: DataFrame, keys: Sequence[str] = feeds.KEYS) -> DataFrame:
    """Per key: count, mean and sample deviation of the non-null spreads."""
    return series_stats(spreads_df, "spread_arg_pct", keys).select(*keys, "n", "media", "sigma")


def spreads_with_stats(
    spreads_df: DataFrame, keys: Sequence[str] = feeds.KEYS, k: float = feeds.SIGMA_K
) -> DataFrame:
    """Every spread row with a spread, with its key's statistics and bounds."""
    present = spreads_df.where(F.col("spread_arg_pct").isNotNull())
    return with_stats(present, "spread_arg_pct", keys, k).select(*keys, *ANOMALY_COLUMNS)


def spread_anomalies(
    spreads_df: DataFrame, keys: Sequence[str] = feeds.KEYS, k: float = feeds.SIGMA_K
) -> DataFrame:
    """Days whose spread lies strictly outside the key's mean plus or minus
    ``k`` sample standard deviations, over all its days, filled ones
    included."""
    return outside_band(spreads_with_stats(spreads_df, keys, k), "spread_arg_pct")


def quote_fill(
    latest_obs: DataFrame,
    as_of: Column | dt.date | str,
    keys: Sequence[str] = feeds.KEYS,
    limit: int = feeds.FILL_LIMIT,
) -> DataFrame:
    """Every casa's daily sell price carried at most ``limit`` days, wide:
    one row per key and calendar day (from the key's first quote day to
    ``as_of``) with ``venta_<casa>`` and ``venta_<casa>_is_filled``.  A flag
    is set exactly when the day's own value is null and a carried one exists,
    so leading days are never flagged."""
    wide = quotes_wide(latest_obs, keys)
    cols = [f"venta_{c}" for c in feeds.CASAS]
    aligned = densify(wide, "fecha_local", keys, as_of, cols)
    return forward_fill(aligned, cols, "fecha", keys, limit=limit, flag_leading=False)


def casas_long(wide: DataFrame, keys: Sequence[str], with_flags: bool = True) -> DataFrame:
    """Wide ``venta_<casa>`` columns to one row per casa (``casa, venta`` and
    ``is_filled`` when ``with_flags``); a fixed seven-way explode, no shuffle."""
    parts = []
    for c in feeds.CASAS:
        fields = [F.lit(c).alias("casa"), F.col(f"venta_{c}").alias("venta")]
        if with_flags:
            fields.append(F.col(f"venta_{c}_is_filled").alias("is_filled"))
        parts.append(F.struct(*fields))
    other = [c for c in wide.columns if not c.startswith("venta_")]
    return wide.select(*other, F.explode(F.array(*parts)).alias("__c")).select(*other, "__c.*")


def casa_spreads(
    daily: DataFrame, filled_quotes: DataFrame, keys: Sequence[str] = feeds.KEYS
) -> DataFrame:
    """Every casa's premium over the filled official BCRA rate, per daily-rates
    row: ``casa, venta, spread_pct`` (null when either side is null or the
    base is 0)."""
    venta_cols = [f"venta_{c}" for c in feeds.CASAS]
    q = filled_quotes.select(*keys, "fecha", *venta_cols)
    joined = daily.select(*keys, "fecha", "bcra_oficial").join(q, [*keys, "fecha"], "left")
    long = casas_long(joined, [*keys, "fecha"], with_flags=False)
    return long.select(
        *keys, "fecha", "casa", "venta", spread_pct("venta", "bcra_oficial").alias("spread_pct")
    )


def mxn_interbank_spread(latest_obs: DataFrame, keys: Sequence[str] = feeds.KEYS) -> DataFrame:
    """Premium of the 48-hour interbank rate over the FIX, in percent to 4
    places, per key and day where both exist and the FIX is not 0."""
    x = latest_obs.where(F.col("feed") == "banxico")
    wide = pivot_series(
        x, [*keys, "fecha_local"], "series", "value",
        {feeds.FIX_SERIES: "fix", feeds.INTERBANK_SERIES: "interbank"},
    )
    wide = wide.where(
        F.col("fix").isNotNull() & F.col("interbank").isNotNull() & (F.col("fix") != 0)
    )
    return wide.select(
        *keys, "fecha_local", "fix", "interbank",
        spread_pct("interbank", "fix", scale=4).alias("spread_pct"),
    )


def replay_latest(
    obs: DataFrame, first_day: dt.date | str, last_day: dt.date | str
) -> DataFrame:
    """For each replay day D from ``first_day`` to ``last_day``: the latest
    version of every observation among rows loaded before D + 1 at 00:00 UTC,
    with D in column ``as_of``.

    Versions of one observation are ordered by load; version i is the latest
    seen at the end of every day from its load day up to the day before the
    next version's load day.  A window over each observation's versions finds
    that range, and only the days of the range are generated, so the output
    has at most one row per observation and replay day, however many
    versions exist.  Only the last version of each load day reaches that
    window, and observations without a day, which no calendar holds, do not.
    """
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    w = Window.partitionBy(*OBS_KEY).orderBy(*[F.col(c).asc() for c in LOAD_ORDER])
    loaded = F.to_date("ingested_at")
    obs = obs.where(F.col("fecha_local").isNotNull()).withColumn("__loaded", loaded)
    obs = latest(obs, [*OBS_KEY, "__loaded"], LOAD_ORDER)
    next_loaded = F.to_date(F.lead("ingested_at").over(w))
    start = F.greatest(loaded, lo)
    end = F.least(F.coalesce(F.date_sub(next_loaded, 1), hi), hi)
    ranged = obs.select(*obs.columns, start.alias("__from"), end.alias("__to"))
    ranged = ranged.where(F.col("__from") <= F.col("__to"))
    days = F.explode(F.sequence("__from", "__to", F.expr("interval 1 day")))
    return ranged.select(days.alias("as_of"), *LATEST_COLUMNS)


def point_in_time_spreads(
    obs: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    limit: int = feeds.FILL_LIMIT,
) -> DataFrame:
    """The spreads mart as a run at the end of each day from ``first_day`` to
    ``last_day`` would have built it from the rows loaded by then.

    The replay day becomes one more series key, so all days are computed in
    a single plan: calendars end on their replay day, and every window and
    join partitions on ``(as_of, market)``."""
    keys = ("as_of", feeds.MARKET)
    latest_pit = replay_latest(daily_inputs(obs), first_day, last_day)
    daily = daily_rates(latest_pit, F.col("as_of"), keys, limit)
    return spreads(daily, keys=keys).drop("calculated_at")


def rate_volatility(
    daily: DataFrame,
    window: int = 20,
    keys: Sequence[str] = feeds.KEYS,
) -> DataFrame:
    """Rolling volatility of each daily rate: per key, series (``bcra_oficial``,
    ``dolar_blue``, ``mxn_fix``) and day with a real (not carried) value, the
    log return since the previous real value and the sample standard
    deviation of the last ``window`` returns (null until ``window`` returns
    exist).  Carried days are left out, so a weekend adds no zero returns; a
    day without a return, next to a rate of zero, has no deviation either.

    One window per key and series, bounded by the calendar's length."""
    cells = []
    for col in FILLED_SERIES:
        real = F.when(~F.col(FLAG_NAMES[col]) & F.col(col).isNotNull(), F.col(col))
        cells.append(F.struct(F.lit(col).alias("series"), real.alias("value")))
    long = daily.select(*keys, "fecha", F.explode(F.array(*cells)).alias("__c"))
    long = long.select(*keys, "fecha", "__c.series", "__c.value").where(F.col("value").isNotNull())
    w = Window.partitionBy(*keys, "series").orderBy("fecha")
    prev = F.lag("value").over(w)
    ret = F.when((F.col("value") > 0) & (prev > 0),
                 F.log(F.col("value").cast("double") / prev.cast("double")))
    with_ret = long.withColumn("log_return", ret)
    # Days without a return have frames of their own, so they use up no place.
    returns = Window.partitionBy(*keys, "series", F.col("log_return").isNull()).orderBy("fecha")
    frame = returns.rowsBetween(-(window - 1), Window.currentRow)
    vol = F.when(F.count("log_return").over(frame) == window, F.stddev_samp("log_return").over(frame))
    return with_ret.withColumn("volatility", vol).select(
        *keys, "series", "fecha", "value", "log_return", "volatility"
    )


def official_cross(daily: DataFrame) -> DataFrame:
    """Pesos per Mexican peso on each day with both official dollar rates,
    carried ones included: the official rate over the FIX, rounded half away
    from zero, null where the FIX is zero."""
    both = daily.where(F.col("bcra_oficial").isNotNull() & F.col("mxn_fix").isNotNull())
    cross = F.when(F.col("mxn_fix") != 0, F.col("bcra_oficial") / F.col("mxn_fix"))
    return both.select(
        feeds.MARKET, "fecha", "bcra_oficial", "mxn_fix",
        cross.cast("decimal(20,4)").alias("ars_per_mxn"), "bcra_is_filled", "mxn_is_filled",
    )


def quote_candles(quotes: DataFrame) -> DataFrame:
    """First, highest, lowest and last ``venta`` per market, day and casa, over
    all instants quoted that day.  ``quotes`` are those of
    :func:`rateloom.plans.intraday.current_quotes`."""
    return quotes.groupBy("market", "fecha_local", "casa").agg(
        F.min_by("venta", "fecha_utc").alias("open"), F.max("venta").alias("high"),
        F.min("venta").alias("low"), F.max_by("venta", "fecha_utc").alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def variable_history(variables: DataFrame) -> DataFrame:
    """The record loaded last of each market, variable and day; a later null
    replaces an earlier value."""
    current = latest(
        variables, ["market", "id_variable", "fecha"], ("ingested_at", "source_file", "pos"))
    return current.select("market", "id_variable", "fecha", "descripcion", "categoria", "valor", "raw_id")
