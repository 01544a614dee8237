"""Operational views over raw and staged data: record counts per payload,
revision history, feed freshness and late loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.functions.casts import to_int, to_rate
from rateloom.functions.dates import parse_dmy_day, parse_instant, parse_iso_day
from rateloom.functions.json import (
    json_array,
    json_at,
    json_fingerprint,
    json_text,
    parse_payload,
    quote_numbers,
)
from rateloom.operators.flatten import unnest
from rateloom.plans import feeds
from rateloom.plans.marts import LOAD_ORDER, OBS_KEY

#: Poll time stamped in a landing file name: <stem>_<yyyyMMdd_HHmmss>.json
STAMP_PATTERN = r"^[A-Za-z0-9_]+_(\d{8}_\d{6})\.json$"


def payload_counts(raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """Records in each raw payload: ``source, market, raw_id, records,
    series_count``.

    * bcra_variables: size of ``results`` when the payload is an object with
      a results array, else the size of the root array;
    * bcra_tipo_cambio: size of ``results[0].detalle`` (0 when missing);
    * dolarapi: size of the root array;
    * banxico: ``series_count`` elements of ``bmx.series`` and ``records`` the
      sum of their ``datos`` sizes.
    """
    def arr_size(v: Column, path: str) -> Column:
        return F.size(json_array(v, path))

    def prep(source: str) -> DataFrame:
        return raw_by_source[source].select(
            F.lit(source).alias("source"), "market", F.col("id").alias("raw_id"),
            parse_payload("raw_payload").alias("v"),
        )

    def size_or_zero(v: Column, path: str) -> Column:
        a = json_array(v, path)
        return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))

    null_int = F.lit(None).cast("int")
    parts = []
    if "bcra_variables" in raw_by_source:
        v = F.col("v")
        rec = F.coalesce(
            F.when(json_array(v, "$.results").isNotNull(), arr_size(v, "$.results")),
            F.when(json_array(v, "$").isNotNull(), arr_size(v, "$")),
        )
        parts.append(prep("bcra_variables").select(
            "source", "market", "raw_id", rec.cast("bigint").alias("records"),
            null_int.alias("series_count")))
    if "bcra_tipo_cambio" in raw_by_source:
        parts.append(prep("bcra_tipo_cambio").select(
            "source", "market", "raw_id",
            size_or_zero(F.col("v"), "$.results[0].detalle").cast("bigint").alias("records"),
            null_int.alias("series_count")))
    if "dolarapi" in raw_by_source:
        parts.append(prep("dolarapi").select(
            "source", "market", "raw_id",
            F.when(json_array(F.col("v"), "$").isNotNull(), arr_size(F.col("v"), "$"))
            .cast("bigint").alias("records"),
            null_int.alias("series_count")))
    if "banxico" in raw_by_source:
        series = json_array(F.col("v"), "$.bmx.series")
        datos = F.aggregate(
            series, F.lit(0).cast("bigint"),
            lambda acc, s: acc + F.coalesce(
                F.size(F.try_variant_get(s, "$.datos", "array<variant>")), F.lit(0)
            ).cast("bigint"),
        )
        parts.append(prep("banxico").select(
            "source", "market", "raw_id",
            F.when(series.isNull(), F.lit(0).cast("bigint")).otherwise(datos).alias("records"),
            F.when(series.isNull(), F.lit(0)).otherwise(F.size(series)).cast("int")
            .alias("series_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revision_audit(obs: DataFrame) -> DataFrame:
    """Observations staged more than once, with their versions, distinct
    values, first and latest value and whether the latest differs.

    One aggregate on the observation key: ``min`` and ``max`` of a struct led
    by the load order pick the first and latest versions, and both combine
    partially before the shuffle."""
    order = [F.col(c) for c in LOAD_ORDER]
    version = F.struct(*order, F.col("value").alias("value"))
    agg = obs.groupBy(*OBS_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.col("value")).alias("distinct_values"),
        F.min(version).alias("__first"),
        F.max(version).alias("__latest"),
    )
    first, last = F.col("__first.value"), F.col("__latest.value")
    return agg.where(F.col("versions") >= 2).select(
        *OBS_KEY, "versions", "distinct_values",
        first.alias("first_value"), last.alias("latest_value"),
        (~first.eqNullSafe(last)).alias("changed"),
    )


def feed_freshness(
    raw_by_feed: dict[str, DataFrame],
    staged_by_feed: dict[str, DataFrame],
    as_of: dt.date | str,
) -> DataFrame:
    """Per market and feed with raw rows: files loaded, last load time, last
    observation day not after ``as_of`` and days behind ``as_of``."""
    end = F.lit(as_of).cast("date")
    out = None
    for feed, raw in raw_by_feed.items():
        loads = raw.groupBy("market").agg(
            F.count(F.lit(1)).alias("files"), F.max("ingested_at").alias("last_ingested_at")
        )
        seen = (
            staged_by_feed[feed].where(F.col("fecha_local") <= end)
            .groupBy("market").agg(F.max("fecha_local").alias("last_observation"))
        )
        part = loads.join(seen, "market", "left").select(
            "market", F.lit(feed).alias("feed"), "files", "last_ingested_at", "last_observation",
            F.datediff(end, F.col("last_observation")).alias("days_behind"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def poll_time(source_file: Column | str) -> Column:
    """The UTC poll time stamped in a file name, or null when the name does
    not follow ``<stem>_<yyyyMMdd_HHmmss>.json``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    stamp = F.regexp_extract(c, STAMP_PATTERN, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss")))


def late_loads(raw_by_source: dict[str, DataFrame], late_hours: float = 24.0) -> DataFrame:
    """Per market and source: files, files loaded more than ``late_hours``
    after their poll, and the largest delay in hours."""
    out = None
    for source, raw in raw_by_source.items():
        delay = (
            F.unix_micros(F.col("ingested_at")) - F.unix_micros(poll_time("source_file"))
        ) / F.lit(3_600_000_000.0)
        part = (
            raw.select("market", delay.alias("delay"))
            .groupBy("market")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.count_if(F.col("delay") > late_hours).alias("late_files"),
                F.max("delay").alias("max_delay_hours"),
            )
            .select("market", F.lit(source).alias("source"), "files", "late_files",
                    "max_delay_hours")
        )
        out = part if out is None else out.unionByName(part)
    return out



def uncastable_values(raw_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Numbers, dates and instants that are present but do not cast, as written:
    ``feed, market, raw_id, source_file, field, value_text`` and ``n``, the
    staged rows holding them.  Strict staging of a feed fails exactly when it
    has a row here."""
    lineage = ("market", "raw_id", "source_file")

    def payloads(feed: str, *numbers: str) -> DataFrame:
        return raw_by_feed[feed].select(
            "market", F.col("id").alias("raw_id"), "source_file", "raw_payload",
            parse_payload(quote_numbers("raw_payload", *numbers)).alias("v"))

    def failing(field: str, cast, of: str = "e", written: Column | None = None) -> Column:
        text = json_text(of, f"$.{field}")
        shown = text if written is None else written
        return F.when(text.isNotNull() & cast(text).isNull(),
                      F.struct(F.lit(field).alias("field"), shown.alias("value_text")))

    # An id written 4.0 casts as a number but not as text, so ids are judged
    # unquoted and quoted only to be shown.
    written_id = json_text(parse_payload(quote_numbers("raw_payload", "idVariable")), "$.results[0].idVariable")
    bcra = payloads("bcra", "fecha", "valor").withColumn("r", json_at("v", "$.results[0]"))
    series = unnest(payloads("banxico", "fecha", "dato"), "v", "$.bmx.series", "s")
    checked = {
        "bcra": (unnest(bcra, "r", "$.detalle", "e"), [
            failing("idVariable", to_int, "r", written_id), failing("fecha", parse_iso_day), failing("valor", to_rate)]),
        "dolarapi": (unnest(payloads("dolarapi", "compra", "venta", "fechaActualizacion"), "v", "$", "e"), [
            failing("compra", to_rate), failing("venta", to_rate), failing("fechaActualizacion", parse_instant)]),
        "banxico": (unnest(series, "s", "$.datos", "e"), [
            failing("fecha", parse_dmy_day), failing("dato", to_rate)]),
    }
    out = None
    for feed, (rows, failures) in checked.items():
        part = rows.select(F.lit(feed).alias("feed"), *lineage, F.inline(F.array_compact(F.array(*failures))))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("feed", *lineage, "field", "value_text").agg(F.count("*").alias("n"))


def reconcile(landed: DataFrame, raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """Every landed or loaded file with its ``status``: ``same`` or ``changed``
    content since it was loaded, ``pending`` or ``broken`` if it never was, and
    ``archived`` if it is no longer in the landing folder.

    ``landed`` has ``market, source, file_name, content, valid``.  Contents are
    compared as JSON values by fingerprints taken where they are read, so no
    payload is shuffled.  Of a name loaded twice, the least id counts.
    """
    loaded = None
    for source, raw in raw_by_source.items():
        part = raw.select("market", F.lit(source).alias("source"), "source_file", "id",
                          json_fingerprint("raw_payload").alias("loaded"))
        loaded = part if loaded is None else loaded.unionByName(part)
    key = ["market", "source", "source_file"]
    loaded = loaded.groupBy(*key).agg(F.min_by("loaded", "id").alias("loaded"), F.lit(True).alias("is_loaded"))
    landed = landed.select("market", "source", F.col("file_name").alias("source_file"), "valid",
                           json_fingerprint("content").alias("landed"))
    status = (
        F.when(F.col("valid").isNull(), "archived")
        .when(F.col("is_loaded").isNull(), F.when(F.col("valid"), "pending").otherwise("broken"))
        .when(F.col("valid") & (F.col("landed") == F.col("loaded")), "same")
        .otherwise("changed")
    )
    return landed.join(loaded, key, "full").select(*key, status.alias("status"))


def official_rate_check(official: DataFrame, catalog: DataFrame) -> DataFrame:
    """The latest official rates against the catalog's retail rate, per market and
    day found on either side: ``wrong_series`` where another variable was loaded as
    the official rate, ``unmatched`` without two values, ``differs`` beyond the
    catalog's two decimals, else ``same``."""
    loaded = official.where(F.col("fecha_local").isNotNull()).select(
        "market", F.col("fecha_local").alias("fecha"), F.lit(True).alias("loaded"), "id_variable",
        F.col("valor").alias("series_value"))
    listed = catalog.where((F.col("id_variable") == feeds.RETAIL_RATE) & F.col("fecha").isNotNull()).select(
        "market", "fecha", F.col("valor").alias("catalog_value"))
    wrong = F.col("loaded") & ~F.col("id_variable").eqNullSafe(F.lit(feeds.RETAIL_RATE))
    status = (
        F.when(wrong, "wrong_series")
        .when(F.col("series_value").isNull() | F.col("catalog_value").isNull(), "unmatched")
        .when(F.abs(F.col("series_value") - F.col("catalog_value")) > F.lit("0.01").cast("decimal(3,2)"), "differs")
        .otherwise("same"))
    return loaded.join(listed, ["market", "fecha"], "full").select(
        "market", "fecha", "id_variable", "series_value", "catalog_value", status.alias("status"))
