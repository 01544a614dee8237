"""A small invented landing history shared by several tests.

All rates, dates and file names are made up for the tests.  Loaded in one
batch in a UTC session with ``as_of = 2026-06-29``.
"""

import datetime as dt

from pyspark.sql import functions as F

MARKET = "m1"
LOAD_TIME = dt.datetime(2026, 6, 29, 23, 0, 0)

# (source folder, file name, content): the landing files, in name order.
FILES = [
    ("bcra_tipo_cambio", "tipo_cambio_20260619_220000.json",
     '{"results":[{"idVariable":4,"detalle":[{"fecha":"2026-06-18","valor":800},{"fecha":"2026-06-19","valor":1005}]}]}'),
    ("bcra_tipo_cambio", "tipo_cambio_20260622_220000.json",
     '{"results":[{"idVariable":4,"detalle":[{"fecha":"2026-06-19","valor":1000},{"fecha":"2026-06-22","valor":1010.12345}]}]}'),
    ("bcra_tipo_cambio", "tipo_cambio_20260629_220000.json",
     '{"results":[{"idVariable":4,"detalle":[{"fecha":"2026-06-22","valor":1010.12345},{"fecha":"2026-06-29","valor":1020}]}]}'),
    ("bcra_variables", "variables_20260629_220000.json",
     '{"results":[{"idVariable":4},{"idVariable":5}]}'),
    ("dolarapi", "cotizaciones_20260618_160000.json",
     '[{"casa":"blue","nombre":"Blue","compra":790,"venta":801,"fechaActualizacion":"2026-06-18T15:00:00.000Z"},{"casa":"oficial","nombre":"Oficial","compra":780,"venta":805,"fechaActualizacion":"2026-06-18T15:00:00.000Z"}]'),
    ("dolarapi", "cotizaciones_20260619_160000.json",
     '[{"casa":"blue","nombre":"Blue","compra":1030,"venta":1050,"fechaActualizacion":"2026-06-19T15:00:00.000Z"}]'),
    ("dolarapi", "cotizaciones_20260619_200000.json",
     '[{"casa":"blue","nombre":"Blue","compra":990,"venta":1010,"fechaActualizacion":"2026-06-19T19:00:00.000Z"}]'),
    ("dolarapi", "cotizaciones_20260623_020000.json",
     '[{"casa":"blue","nombre":"Blue","compra":1000,"venta":1020,"fechaActualizacion":"2026-06-23T01:30:00.000Z"}]'),
    ("dolarapi", "cotizaciones_20260629_200000.json",
     '[{"casa":"blue","nombre":"Blue","compra":1500,"venta":1530,"fechaActualizacion":"2026-06-29T19:00:00.000Z"},{"casa":"tarjeta","nombre":"Tarjeta","compra":null,"venta":1326,"fechaActualizacion":"2026-06-29T19:00:00.000Z"}]'),
    ("banxico", "tipo_cambio_20260623_220000.json",
     '{"bmx":{"series":[{"idSerie":"SF60653","titulo":"FIX","datos":[{"fecha":"17/06/2026","dato":"17.1000"},{"fecha":"23/06/2026","dato":"17.2500"}]},{"idSerie":"SF46410","titulo":"48h","datos":[{"fecha":"23/06/2026","dato":"17.3000"}]}]}}'),
    ("banxico", "tipo_cambio_20260629_220000.json",
     '{"bmx":{"series":[{"idSerie":"SF60653","titulo":"FIX","datos":[{"fecha":"23/06/2026","dato":"17.2500"},{"fecha":"29/06/2026","dato":"17.5000"}]},{"idSerie":"SF46410","titulo":"48h"}]}}'),
]

# Expected daily rows: fecha, bcra_oficial, dolar_blue, mxn_fix, flags, spread.
# None in the spread column marks a day dropped from the spreads mart.
EXPECTED = [
    ("2026-06-18", "800.0000", "801.0000", None, False, False, True, "0.13"),
    ("2026-06-19", "1000.0000", "1010.0000", None, False, False, True, "1.00"),
    ("2026-06-20", "1000.0000", "1010.0000", None, True, True, True, "1.00"),
    ("2026-06-21", "1000.0000", "1010.0000", None, True, True, True, "1.00"),
    ("2026-06-22", "1010.1235", "1010.0000", None, False, True, False, "-0.01"),
    ("2026-06-23", "1010.1235", "1020.0000", "17.2500", True, False, False, "0.98"),
    ("2026-06-24", "1010.1235", "1020.0000", "17.2500", True, True, True, "0.98"),
    ("2026-06-25", "1010.1235", "1020.0000", "17.2500", True, True, True, "0.98"),
    ("2026-06-26", None, "1020.0000", "17.2500", False, True, True, "null"),
    ("2026-06-27", None, None, None, False, False, False, None),
    ("2026-06-28", None, None, None, False, False, False, None),
    ("2026-06-29", "1020.0000", "1530.0000", "17.5000", False, False, False, "50.00"),
]


def landing_frame(spark):
    """The files as a landing listing: market, source, file_name, content."""
    rows = [(MARKET, s, f, c) for s, f, c in FILES]
    return spark.createDataFrame(rows, "market string, source string, file_name string, content string")


def raw_tables(spark):
    """The files as raw tables, by source: ids in name order, one load time."""
    out = {}
    for source in ("bcra_tipo_cambio", "dolarapi", "banxico", "bcra_variables"):
        rows = [
            (i + 1, MARKET, f, LOAD_TIME, c)
            for i, (s, f, c) in enumerate(x for x in FILES if x[0] == source)
        ]
        out[source] = spark.createDataFrame(
            rows,
            "id bigint, market string, source_file string, ingested_at timestamp, raw_payload string",
        ).withColumn("ingested_at", F.col("ingested_at") + F.expr("make_interval(0,0,0,0,0,0,id)"))
    return out
