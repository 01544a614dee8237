"""Staging: flatten raw payloads of the three rate feeds into typed rows.

Each raw row holds one JSON response.  The payload is parsed once into a
VARIANT, then the array of interest is exploded in the same task, so staging
is a narrow transformation of the raw scan: no shuffle, and a filter on
``market`` or ``ingested_at`` reaches the Parquet scan.

``strict=True`` casts with ANSI semantics and fails the query on the first
rate or id that does not cast; the default leaves such values null for the
checks to report.  ``with_position=True`` keeps the element's position in its
payload (``pos``, and ``series_pos`` for Banxico), which breaks ties between
rows loaded together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.functions.casts import to_int, to_rate
from rateloom.functions.clock import day_of, local_to_utc
from rateloom.functions.dates import parse_dmy_day, parse_instant, parse_iso_day
from rateloom.functions.json import json_array, json_at, json_text, parse_payload
from rateloom.operators.flatten import unnest, with_lineage
from rateloom.plans import feeds

LINEAGE = ("market", "raw_id", "source_file", "ingested_at")

BCRA_COLUMNS = (*LINEAGE, "id_variable", "fecha_local", "fecha_utc", "valor", "moneda", "fuente")
DOLARAPI_COLUMNS = (
    *LINEAGE, "casa", "nombre", "compra", "venta", "fecha_utc", "fecha_local", "moneda",
)
BANXICO_COLUMNS = (
    *LINEAGE, "id_serie", "titulo", "fecha_local", "fecha_utc", "valor", "moneda",
)


def _envelope(raw: DataFrame) -> DataFrame:
    return raw.select(
        "market",
        F.col("id").alias("raw_id"),
        "source_file",
        "ingested_at",
        parse_payload("raw_payload").alias("__v"),
    )


def stage_bcra(raw: DataFrame, strict: bool = False, with_position: bool = False) -> DataFrame:
    """One row per element of ``results[0].detalle`` of each BCRA payload.

    Later ``results`` elements are ignored; a missing or empty array gives no
    rows.  Days are stamped at 18:00 Buenos Aires time.
    """
    df = _envelope(raw)
    df = df.withColumn("__r0", json_at("__v", "$.results[0]"))
    df = unnest(df, "__r0", "$.detalle", "__e", "pos")
    df = df.select(
        *LINEAGE,
        "pos",
        to_int(json_text("__r0", "$.idVariable"), strict).alias("id_variable"),
        parse_iso_day(json_text("__e", "$.fecha"), strict).alias("fecha_local"),
        to_rate(json_text("__e", "$.valor"), strict).alias("valor"),
    )
    df = df.withColumn("fecha_utc", local_to_utc("fecha_local", feeds.BCRA_TZ, feeds.BCRA_HOUR))
    df = with_lineage(df, moneda="ARS", fuente=feeds.BCRA_FUENTE)
    cols = [*BCRA_COLUMNS, "pos"] if with_position else list(BCRA_COLUMNS)
    return df.select(*cols)


def stage_dolarapi(
    raw: DataFrame, strict: bool = False, with_position: bool = False, tz: str = "UTC"
) -> DataFrame:
    """One row per quote of each DolarAPI payload's root array.

    ``casa`` and ``nombre`` are kept exactly as sent.  ``fecha_local`` is the
    calendar day of the update instant in zone ``tz`` (UTC by default, so a
    late-evening Buenos Aires quote falls on the next day).
    """
    df = unnest(_envelope(raw), "__v", "$", "__e", "pos")
    df = df.select(
        *LINEAGE,
        "pos",
        json_text("__e", "$.casa").alias("casa"),
        json_text("__e", "$.nombre").alias("nombre"),
        to_rate(json_text("__e", "$.compra"), strict).alias("compra"),
        to_rate(json_text("__e", "$.venta"), strict).alias("venta"),
        parse_instant(json_text("__e", "$.fechaActualizacion"), strict).alias("fecha_utc"),
    )
    df = df.withColumn("fecha_local", day_of("fecha_utc", tz))
    df = with_lineage(df, moneda="ARS")
    cols = [*DOLARAPI_COLUMNS, "pos"] if with_position else list(DOLARAPI_COLUMNS)
    return df.select(*cols)


def stage_banxico(raw: DataFrame, strict: bool = False, with_position: bool = False) -> DataFrame:
    """One row per series and data point of each Banxico payload.

    Dates are day-first; days are stamped at midnight Mexico City time.  Every
    series is kept, known or not; a series without ``datos`` gives no rows.
    """
    df = unnest(_envelope(raw), "__v", "$.bmx.series", "__s", "series_pos")
    df = unnest(df, "__s", "$.datos", "__e", "pos")
    df = df.select(
        *LINEAGE,
        "series_pos",
        "pos",
        json_text("__s", "$.idSerie").alias("id_serie"),
        json_text("__s", "$.titulo").alias("titulo"),
        parse_dmy_day(json_text("__e", "$.fecha"), strict).alias("fecha_local"),
        to_rate(json_text("__e", "$.dato"), strict).alias("valor"),
    )
    df = df.withColumn(
        "fecha_utc", local_to_utc("fecha_local", feeds.BANXICO_TZ, feeds.BANXICO_HOUR)
    )
    df = with_lineage(df, moneda="MXN")
    cols = [*BANXICO_COLUMNS, "series_pos", "pos"] if with_position else list(BANXICO_COLUMNS)
    return df.select(*cols)


def stage_variables(raw: DataFrame) -> DataFrame:
    """One row per monetary variable of each catalog payload, which lists them
    under ``results`` or at its root."""
    records = F.coalesce(json_array("__v", "$.results"), json_array("__v", "$"))
    df = _envelope(raw).select(*LINEAGE, F.posexplode(records).alias("pos", "__e"))
    return df.select(
        *LINEAGE,
        "pos",
        to_int(json_text("__e", "$.idVariable")).alias("id_variable"),
        parse_iso_day(json_text("__e", "$.fecha")).alias("fecha"),
        json_text("__e", "$.descripcion").alias("descripcion"),
        json_text("__e", "$.categoria").alias("categoria"),
        json_text("__e", "$.valor").try_cast("decimal(20,4)").alias("valor"),
    )
