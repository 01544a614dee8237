"""The staged feeds as SQL over the raw tables, for views of the catalog.

A catalog view holds SQL text, so it reads the raw files there are when it is
queried, in any session.  Each statement gives the columns and rows of its
function in :mod:`rateloom.plans.staging`; ``:raw`` stands for the raw table.

The rows must not depend on the settings of the reading session.  So payloads
are read with a fixed schema, which keeps the last value of a repeated key
always, while parsing to a VARIANT rejects such payloads unless a setting allows
them.  All fields are read as text; numbers are quoted before, as the parser
would round them.  Days of instants are counted in UTC, not in the session's zone.
"""

from __future__ import annotations


def _quoted(*fields: str) -> str:
    """SQL for the payload with the numbers of ``fields`` as strings; see
    :func:`rateloom.functions.json.quote_numbers`."""
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    pattern = rf'("(?:{"|".join(fields)})"\s*:\s*)({number})(?=\s*[,}}\]])'
    return f"""regexp_replace(raw_payload, r'{pattern}', '$1"$2"')"""


STAGE_BCRA_SQL = rf"""
SELECT market, raw_id, source_file, ingested_at, id_variable, fecha_local,
       make_timestamp(year(fecha_local), month(fecha_local), day(fecha_local),
                      18, 0, 0, 'America/Argentina/Buenos_Aires') AS fecha_utc,
       valor, 'ARS' AS moneda, 'bcra_oficial_minorista' AS fuente
FROM (
  SELECT market, raw_id, source_file, ingested_at,
         try_cast(result.idVariable AS int) AS id_variable,
         CASE WHEN detail.fecha RLIKE r'^\d{{4}}-\d{{2}}-\d{{2}}$' THEN try_to_date(detail.fecha, 'yyyy-MM-dd') END AS fecha_local,
         try_cast(detail.valor AS decimal(12,4)) AS valor
  FROM (SELECT market, id AS raw_id, source_file, ingested_at,
               get(from_json({_quoted("valor", "idVariable")},
                   'results array<struct<idVariable string, detalle array<struct<fecha string, valor string>>>>').results, 0) AS result
        FROM :raw)
  LATERAL VIEW explode(result.detalle) AS detail
)"""

STAGE_DOLARAPI_SQL = rf"""
SELECT market, raw_id, source_file, ingested_at, casa, nombre, compra, venta, fecha_utc,
       date_from_unix_date(CAST(floor(unix_micros(fecha_utc) / 86400000000) AS int)) AS fecha_local, 'ARS' AS moneda
FROM (
  SELECT market, id AS raw_id, source_file, ingested_at, quote.casa, quote.nombre,
         try_cast(quote.compra AS decimal(12,4)) AS compra,
         try_cast(quote.venta AS decimal(12,4)) AS venta,
         CASE WHEN quote.fechaActualizacion
                   RLIKE r'^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}:?\d{{2}})$'
              THEN try_cast(quote.fechaActualizacion AS timestamp) END AS fecha_utc
  FROM :raw
  LATERAL VIEW explode(CASE WHEN raw_payload RLIKE r'^\s*\[' THEN from_json({_quoted("compra", "venta")},
      'array<struct<casa string, nombre string, compra string, venta string, fechaActualizacion string>>') END) AS quote
)"""

STAGE_BANXICO_SQL = rf"""
SELECT market, raw_id, source_file, ingested_at, id_serie, titulo, fecha_local,
       make_timestamp(year(fecha_local), month(fecha_local), day(fecha_local),
                      0, 0, 0, 'America/Mexico_City') AS fecha_utc,
       valor, 'MXN' AS moneda
FROM (
  SELECT market, id AS raw_id, source_file, ingested_at, series.idSerie AS id_serie, series.titulo,
         CASE WHEN point.fecha RLIKE r'^\d{{1,2}}/\d{{1,2}}/\d{{4}}$' THEN try_to_date(point.fecha, 'd/M/yyyy') END AS fecha_local,
         try_cast(point.dato AS decimal(12,4)) AS valor
  FROM :raw
  LATERAL VIEW explode(from_json({_quoted("dato")},
      'bmx struct<series array<struct<idSerie string, titulo string, datos array<struct<fecha string, dato string>>>>>').bmx.series) AS series
  LATERAL VIEW explode(series.datos) AS point
)"""
