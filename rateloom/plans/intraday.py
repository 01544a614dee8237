"""Analytics on the quotes of a day as they were made, not only the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.functions.arith import spread_pct
from rateloom.functions.clock import local_to_utc
from rateloom.operators.asof import as_of_join
from rateloom.operators.series import latest
from rateloom.plans import feeds
from rateloom.session import materialize

#: Seconds after which a quote no longer stands for the market.
QUOTE_AGE = feeds.FILL_LIMIT * 86_400
#: Size of a quantile sketch: ranks are off by less than half a percent.
SKETCH_SIZE = 1000
BAND_WIDTH = 1.5  # quartile distances on either side of the median


def current_quotes(quotes: DataFrame) -> DataFrame:
    """One version of every quote with a price: the one loaded last per market,
    casa and instant.  ``quotes`` are staged with their position."""
    timed = quotes.where(F.col("fecha_utc").isNotNull())
    current = latest(timed, ["market", "casa", "fecha_utc"], ("ingested_at", "source_file", "pos"))
    return current.where(F.col("venta").isNotNull())


def spreads_at_close(official: DataFrame, quotes: DataFrame) -> DataFrame:
    """For every official rate (``market, fecha_local, value``) and casa the quote
    in force when the official market closed, and its premium over that rate.
    ``quotes`` are those of :func:`current_quotes`."""
    rates = official.where(F.col("fecha_local").isNotNull() & F.col("value").isNotNull()).select(
        "market", F.col("fecha_local").alias("fecha"), F.explode(F.array(*map(F.lit, feeds.CASAS))).alias("casa"),
        F.col("value").alias("bcra_oficial"),
        local_to_utc("fecha_local", feeds.BCRA_TZ, feeds.BCRA_HOUR).alias("close"))
    offers = quotes.select("market", "casa", F.col("fecha_utc").alias("quote_at"), "venta")
    matched = as_of_join(rates, offers, ["market", "casa"], "close", "quote_at", ["venta"], QUOTE_AGE)
    return matched.select("market", "fecha", "casa", "bcra_oficial", "quote_at", "venta",
                          spread_pct("venta", "bcra_oficial").alias("spread_pct"))


def quote_sketches(quotes: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """A quantile sketch of the prices per market, casa and month.  Sketches of
    several months or casas can be merged (``kll_merge_agg_double``), so longer
    periods need no quotes again."""
    return quotes.groupBy("market", "casa", F.trunc("fecha_local", "month").alias("month")).agg(
        F.count("*").alias("quotes"), F.kll_sketch_agg_double(F.col("venta").cast("double"), size).alias("sketch"))


def quote_bands(quotes: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Median, quartiles and a band around the median per market, casa and month,
    with the number of quotes outside.  A few extreme quotes don't move the band.

    Quantiles come from a sketch and are prices that were quoted, off in rank by
    less than half a percent; the band and the counts are exact for them."""
    def quantile(p: float):
        return F.kll_sketch_get_quantile_double("sketch", F.lit(p)).cast("decimal(12,4)")

    # Written once: another run of a sketch may give a neighbouring price.
    bands = materialize(quotes.sparkSession, quote_sketches(quotes, size).select(
        "market", "casa", "month", "quotes", quantile(0.25).alias("q1"), quantile(0.5).alias("median"),
        quantile(0.75).alias("q3")))
    reach = F.lit(BAND_WIDTH).cast("decimal(2,1)") * (F.col("q3") - F.col("q1"))
    bands = bands.withColumns({"lower": (F.col("median") - reach).cast("decimal(20,5)"),
                               "upper": (F.col("median") + reach).cast("decimal(20,5)")})
    month = F.trunc("quote.fecha_local", "month")
    same = (F.col("quote.market") == F.col("band.market")) & (month == F.col("band.month"))
    same = same & F.col("quote.casa").eqNullSafe(F.col("band.casa")) & ~F.col("venta").between(F.col("lower"), F.col("upper"))
    outside = quotes.alias("quote").join(bands.alias("band"), same).groupBy(
        "band.market", "band.casa", "band.month").agg(F.count("*").alias("outside"))
    same = F.col("band.casa").eqNullSafe(F.col("out.casa"))
    for column in ("market", "month"):
        same = same & (F.col(f"band.{column}") == F.col(f"out.{column}"))
    return bands.alias("band").join(outside.alias("out"), same, "left").select(
        "band.*", F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"))


def casa_arbitrage(latest_quotes: DataFrame) -> DataFrame:
    """Days on which dollars bought at one casa's ``venta`` could be sold at a
    higher ``compra`` of another, with the gain in percent.  ``latest_quotes`` hold
    one row per market, day and casa."""
    known = latest_quotes.where(F.col("fecha_local").isNotNull() & F.col("casa").isin(*feeds.CASAS))
    offers = F.collect_list(F.struct("casa", "compra", "venta"))  # at most one per known casa
    days = known.groupBy("market", "fecha_local").agg(offers.alias("offers"))
    pairs = days.select("market", "fecha_local", F.explode("offers").alias("buy"), "offers").select(
        "market", "fecha_local", "buy", F.explode("offers").alias("sell"))
    gains = pairs.where((F.col("buy.casa") != F.col("sell.casa")) & (F.col("buy.venta") > 0)
                        & (F.col("sell.compra") > F.col("buy.venta")))
    return gains.select("market", "fecha_local", F.col("buy.casa").alias("buy_casa"), F.col("sell.casa").alias("sell_casa"),
                        "buy.venta", "sell.compra", spread_pct("sell.compra", "buy.venta").alias("gain_pct"))
