"""Table functions: lateral unnesting of JSON arrays and lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.functions.json import json_array


def unnest(
    df: DataFrame,
    v: Column | str,
    path: str,
    alias: str,
    pos_alias: str | None = None,
) -> DataFrame:
    """Lateral inner unnest of the JSON array at ``path`` of VARIANT ``v``.

    Keeps every column of ``df`` and adds one row per element, as VARIANT
    column ``alias``, with its 0-based position in ``pos_alias`` when given.
    A missing path, an empty array or a non-array value gives no rows; a JSON
    null element gives a row holding a VARIANT null.  The explode runs inside
    the scan's stage, so unnesting never shuffles.
    """
    arr = json_array(v, path)
    if pos_alias is None:
        return df.select("*", F.explode(arr).alias(alias))
    return df.select("*", F.posexplode(arr).alias(pos_alias, alias))


def with_lineage(df: DataFrame, **tags: object) -> DataFrame:
    """Add constant tag columns (for example ``moneda="ARS"``).

    Lineage columns (raw id, file name, load time) are carried by the staging
    functions themselves; this adds the constants.  A ``None`` tag becomes a
    typed null string.
    """
    cols = []
    for name, value in tags.items():
        lit = F.lit(None).cast("string") if value is None else F.lit(value)
        cols.append(lit.alias(name))
    return df.select("*", *cols)
