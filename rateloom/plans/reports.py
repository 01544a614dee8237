"""Dashboard datasets read from the marts, newest day first per market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.operators.analytics import newest_first
from rateloom.plans import feeds


def official_vs_blue(daily: DataFrame) -> DataFrame:
    """Official and blue rates of each market on one daily timeline."""
    return newest_first(daily.select("market", "fecha", "bcra_oficial", "dolar_blue"),
                        "fecha", feeds.KEYS)


def spread_history(spreads_df: DataFrame) -> DataFrame:
    """Each market's daily blue-over-official spread series."""
    return newest_first(spreads_df.select("market", "fecha", "spread_arg_pct"), "fecha", feeds.KEYS)


def fix_history(daily: DataFrame) -> DataFrame:
    """Each market's daily MXN FIX series."""
    return newest_first(daily.select("market", "fecha", "mxn_fix"), "fecha", feeds.KEYS)


def value_status(value: str, flag: str) -> Column:
    """``missing`` when the value is null, else ``filled`` when its flag is
    set, else ``real``; a flagged leading day without a value is missing."""
    return (
        F.when(F.col(value).isNull(), "missing")
        .when(F.col(flag), "filled")
        .otherwise("real")
    )


def quality_summary(daily: DataFrame) -> DataFrame:
    """Per market and day, whether each source's value is real, filled or
    missing."""
    return daily.select(
        "market",
        "fecha",
        value_status("bcra_oficial", "bcra_is_filled").alias("bcra_status"),
        value_status("dolar_blue", "dolar_blue_is_filled").alias("blue_status"),
        value_status("mxn_fix", "mxn_is_filled").alias("mxn_status"),
    )
