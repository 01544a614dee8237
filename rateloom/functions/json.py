"""JSON access on payload text, via Spark's VARIANT type.

Payloads are parsed once into a VARIANT and read by path.  VARIANT keeps
numbers exact (decimals stay decimals), so a rate read as text and then cast
never passes through a double.  Paths use Spark's JSON path
syntax: ``$.results[0].detalle``.
"""

from __future__ import annotations

import decimal
import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; text that does not parse gives null.

    With ``spark.sql.variant.allowDuplicateKeys`` on (see
    :func:`rateloom.session.configure`) a repeated key keeps its last value.
    """
    return F.try_parse_json(_col(text))


def json_at(v: Column | str, path: str) -> Column:
    """The VARIANT at ``path``; a missing key, an index past the end or a step
    into a scalar gives null."""
    return F.try_variant_get(_col(v), path, "variant")


def json_text(v: Column | str, path: str) -> Column:
    """The value at ``path`` as text: strings without quotes, numbers in
    their shortest exact form (see :func:`quote_numbers`); JSON null and missing keys give null."""
    return F.try_variant_get(_col(v), path, "string")


def json_array(v: Column | str, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; anything else gives null,
    so an inner explode over it yields no rows."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def json_is_document(text: Column | str) -> Column:
    """True when ``text`` is exactly one JSON document with only JSON white
    space around it; repeated object keys are allowed.

    Spark's JSON parser stops after the first complete value, so trailing
    text would pass a plain parse.  The text is therefore parsed inside an
    array followed by a marker string, its own SHA-256 digest: the result is a
    two-element array ending in that marker only when the text held exactly
    one value and nothing else.  A text cannot contain a string equal to its
    own digest, so the marker cannot be forged by the content.
    """
    t = _col(text)
    marker = F.sha2(t, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit('\n,"'), marker, F.lit('"]')))
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    last = F.try_variant_get(wrapped, "$[1]", "string")
    return F.coalesce((F.size(elements) == 2) & (last == marker), F.lit(False))


def quote_numbers(text: Column | str, *fields: str) -> Column:
    """JSON text in which every number that is the value of a key in ``fields``
    (plain words) is a string.

    VARIANT keeps a number's value but not its form (``1525.6600`` reads as
    ``1525.66``), so numbers that are needed as written are quoted before
    parsing.  Inside a string a key's quotes are escaped, so text that only
    looks like a field is left alone.
    """
    keys = "|".join(fields)
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(_col(text), rf'("(?:{keys})"\s*:\s*)({number})(?=\s*[,}}\]])', '$1"$2"')


_EXACT = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)


def _number(text: str) -> decimal.Decimal:
    return _EXACT.normalize(_EXACT.create_decimal(text)) or decimal.Decimal(0)  # -0 is 0


def _ordered(pairs: list[tuple[str, object]]) -> dict[str, object]:
    return dict(sorted(dict(pairs).items()))


def _fingerprint(text: str | None) -> bytes | None:
    try:
        value = json.loads(text or "", parse_int=_number, parse_float=_number, object_pairs_hook=_ordered)
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return hashlib.sha256(repr(value).encode()).digest()


def json_fingerprint(text: Column | str) -> Column:
    """A digest that two JSON texts share exactly when they hold the same value:
    layout, the order of keys and the form of numbers do not matter, and of a
    repeated key the last counts.  Null for text that is not JSON."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t) for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(run, "binary")(_col(text))
