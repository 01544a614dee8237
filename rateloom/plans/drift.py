"""How the shape of the feeds' payloads changes from week to week.

Staging reads payloads by path, so a field that is renamed or changes its type
turns into nulls without an error.  Comparing the fields seen per week shows when.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): None}


def fields_of(text: str) -> set[tuple[str, str | None]]:
    """Every field of a JSON text and its type, null for JSON null.  A field is a
    path from ``$``, with ``[]`` for the elements of an array."""
    found, open_ = set(), [("$", json.loads(text, parse_int=len, parse_float=len, parse_constant=len))]
    while open_:
        path, value = open_.pop()
        found.add((path, JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            open_ += ((f"{path}.{key}", item) for key, item in value.items())
        elif isinstance(value, list):
            open_ += ((f"{path}[]", item) for item in value)
    return found


def _list_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = set()
        for source, week, payload in zip(*(batch[c].to_pylist() for c in ("source", "week", "raw_payload"))):
            seen |= {(source, week, *field) for field in fields_of(payload)}
        columns = list(zip(*seen)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.date32(), pa.string(), pa.string()))],
            ["source", "week", "field", "type"])


def weekly_fields(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``source, week, field`` and ``types`` of all payloads by the Monday of the
    week they were loaded in.  Tasks hand on each field once per batch."""
    rows = None
    for source, table in raw.items():
        part = table.select(F.lit(source).alias("source"), F.to_date(F.date_trunc("week", "ingested_at")).alias("week"), "raw_payload")
        rows = part if rows is None else rows.unionByName(part)
    fields = rows.mapInArrow(_list_fields, "source string, week date, field string, type string")
    return fields.groupBy("source", "week", "field").agg(F.array_sort(F.collect_set("type")).alias("types"))


def payload_drift(weekly: DataFrame) -> DataFrame:
    """Fields that are new, lost or of other types than in the source's previous
    week with payloads; the first week has nothing to differ from."""
    weeks = weekly.select("source", "week").distinct().withColumn(
        "before", F.lag("week").over(Window.partitionBy("source").orderBy("week"))).where("before is not null")
    after = weekly.join(weeks, ["source", "week"]).select("source", "week", "field", F.col("types").alias("types_after"))
    before = weekly.withColumnRenamed("week", "before").join(weeks, ["source", "before"]).select(
        "source", "week", "field", F.col("types").alias("types_before"))
    change = (F.when(F.col("types_before").isNull(), "new").when(F.col("types_after").isNull(), "lost")
              .otherwise("retyped"))
    both = after.join(before, ["source", "week", "field"], "full")
    return both.where(~F.col("types_before").eqNullSafe(F.col("types_after"))).select(
        "source", "week", "field", change.alias("change"), "types_before", "types_after")
