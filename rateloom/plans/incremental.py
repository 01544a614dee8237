"""Keeping the spreads mart current without parsing the raw history again.

Beside the mart, the latest version of every observation it reads is kept as a
table.  A refresh parses only payloads loaded since, lets their observations
compete with the kept ones, and rebuilds the calendars of markets in which an
observation appeared or got another value.  All other markets keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.operators.series import latest
from rateloom.plans import feeds
from rateloom.plans.marts import LOAD_ORDER, OBS_KEY, daily_inputs

#: Columns of the kept observations, and the last day of the calendars built from them.
KEPT_COLUMNS = (*OBS_KEY, "value", "raw_id", *LOAD_ORDER)
AS_OF = "as_of"


def kept_observations(obs: DataFrame) -> DataFrame:
    """The latest version of every observation that the daily marts read."""
    dated = daily_inputs(obs).where(F.col("fecha_local").isNotNull())
    return latest(dated, list(OBS_KEY), LOAD_ORDER).select(*KEPT_COLUMNS)


def merge_observations(kept: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``kept`` with the observations ``new`` (both one version each) merged in
    by load order, and the versions that replace or join the kept ones.

    Only observations that ``new`` touches are compared; the rest is passed on
    as it is.  Merging the same payloads twice changes nothing.
    """
    key = list(OBS_KEY)
    order = F.struct(*LOAD_ORDER)
    old = kept.select(*key, F.struct("value").alias("old"), order.alias("old order"))
    won = new.join(old, key, "left").where(F.col("old").isNull() | (order > F.col("old order")))
    won = won.select(*KEPT_COLUMNS, (F.col("old").isNull() | ~F.col("old.value").eqNullSafe(F.col("value"))).alias("changed"))
    return kept.join(won.select(*key), key, "left_anti").unionByName(won.select(*KEPT_COLUMNS)), won


def changed_markets(won: DataFrame) -> DataFrame:
    """Markets in which a merged observation is new or has another value."""
    return won.where("changed").select(feeds.MARKET).distinct()
