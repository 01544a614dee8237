"""Changes in the shape of payloads, on invented ones."""

import datetime as dt

from rateloom.plans.drift import fields_of, payload_drift, weekly_fields
from rateloom.sources.raw import RAW_SCHEMA

MONDAY = dt.datetime(2026, 6, 1)


def test_fields_of_a_payload():
    text = '{"a": 1, "a": [null, {"b.c": true}, []], "d": "' + "9" * 10 + '", "e": ' + "9" * 5000 + "}"
    assert fields_of(text) == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", None), ("$.a[]", "object"), ("$.a[]", "array"),
        ("$.a[].b.c", "boolean"), ("$.d", "string"), ("$.e", "number")}


def test_changes_against_the_previous_week_with_payloads(spark):
    def table(*loads):
        rows = [(i, "m", f"{i}.json", MONDAY + dt.timedelta(days=day), text) for i, (day, text) in enumerate(loads)]
        return spark.createDataFrame(rows, RAW_SCHEMA)

    raw = {
        "dolarapi": table((0, '[{"venta": 1}]'), (6, '[{"venta": 2, "nota": null}]'), (21, '[{"venta": "3"}, {"venta": 4}]'),
                          (27, '[{"venta": 5, "moneda": "ARS"}]'), (28, '[{"venta": 1, "moneda": "ARS"}]')),
        "banxico": table((7, "{}"), (15, "{}")),
    }
    found = sorted(map(tuple, payload_drift(weekly_fields(raw)).collect()))
    third, fourth = dt.date(2026, 6, 22), dt.date(2026, 6, 29)
    assert found == [
        ("dolarapi", third, "$[].moneda", "new", None, ["string"]),
        ("dolarapi", third, "$[].nota", "lost", [], None),
        ("dolarapi", third, "$[].venta", "retyped", ["number"], ["number", "string"]),
        ("dolarapi", fourth, "$[].venta", "retyped", ["number", "string"], ["number"])]
