"""Secrets in texts: known forms, and strings that look random.

A long string of mixed letters and digits that no known form explains gets an
encoding and a battery of tests: are the alphabet's symbols equally frequent,
do they run above and below the middle as often as chance has it, and is a
symbol independent of the one before?  A string counts as a secret unless the
tests dismiss it; the share of wrong dismissals is controlled over the corpus,
separately for short and long strings, as short ones carry less evidence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.session import materialize

#: Kinds in their order: pattern, and which matches to keep.
KNOWN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
RANDOM = "random"

#: Strings put to the tests: long enough, and with a digit and a letter.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
MIXED = ("[0-9]", "[A-Za-z]")

#: Groups of symbols that a random string draws in proportion to their number.
#: Names and paths, even short ones, are mostly of one group.
GROUPS = ("[A-Z]", "[a-z]", "[0-9]", "[^A-Za-z0-9]")

_UPPER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_LOWER = _UPPER.lower()
_ALL = _UPPER + _LOWER + _DIGITS

#: Encodings from the narrowest on: pattern and alphabet.  Each has its exact
#: alphabet: a symbol that can't occur counts against a long string.
ENCODINGS = (
    ("[0-9a-f]+", _DIGITS + "abcdef"),
    ("[0-9A-F]+", _DIGITS + "ABCDEF"),
    ("[A-Z2-7]+", _UPPER + "234567"),
    ("[a-z2-7]+", _LOWER + "234567"),
    ("[0-9a-z]+", _DIGITS + _LOWER),
    ("[0-9A-Z]+", _DIGITS + _UPPER),
    ("[1-9A-HJ-NP-Za-km-z]+", "".join(c for c in _ALL if c not in "0OIl")),
    ("[A-Za-z0-9]+", _ALL),
    ("[A-Za-z0-9+/]+", _ALL + "+/"),
    ("[A-Za-z0-9_-]+", _ALL + "-_"),
    (".+", _ALL + "+/-_"),
)
FALSE_DISMISSALS = 0.01
LENGTHS = (20, 32, 48, 80)  # lower ends of the length classes
BINS = 200  # of the evidence, in tenths of a power of ten


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from the left as structs of ``start``, ``end`` (code points,
    end exclusive) and ``value``, the pattern's ``group``."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    gaps = F.transform(F.split(text, pattern, -1), F.length)  # between the matches

    def add(done: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + part["gap"]
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + F.length(part["hit"])).alias("end"), part["value"].alias("value"))))

    parts = F.zip_with(F.arrays_zip(hits.alias("hit"), values.alias("value")), gaps, lambda h, gap: F.struct(
        h["hit"].alias("hit"), h["value"].alias("value"), gap.alias("gap")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found = F.aggregate(F.filter(parts, lambda p: p["hit"].isNotNull()), empty, add)
    return F.when(text.rlike(pattern), found).otherwise(empty)


def known_spans(text: Column) -> dict[str, Column]:
    """Spans of each known kind.  A match that is too short is dropped, and the
    search goes on after it."""
    def long_enough(kind: str) -> Column:
        pattern, least = KNOWN[kind]
        found = matches(text, pattern, int(kind == "assign"))
        return F.filter(found, lambda m: F.length(m["value"]) >= least)

    return {kind: long_enough(kind) for kind in KNOWN}


def _z(statistic: Column, freedom: Column | int) -> Column:
    """A chi-squared statistic as a standard normal one (Wilson-Hilferty)."""
    spread = F.lit(2.0) / (9 * F.lit(freedom))
    return (F.pow(statistic / F.lit(freedom), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def evidence(value: Column) -> Column:
    """Evidence that a string isn't random: tenths of the power of ten by which
    the three tests together are improbable for a random one."""
    def symbols(plain: Column, alphabet: Column) -> Column:
        places = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double"))
        return F.filter(places, lambda s: s > 0)

    return _bound(F.rtrim(value, F.lit("=")), lambda plain: _bound(
        F.coalesce(*(F.when(plain.rlike(f"^{p}$"), a) for p, a in ENCODINGS)), lambda alphabet: _bound(
            symbols(plain, alphabet), lambda found: _improbable(
                found, F.length(alphabet).cast("double"), _uneven_groups(plain, alphabet)))))


def _uneven_groups(plain: Column, alphabet: Column) -> Column:
    """How far the shares of :data:`GROUPS` are from those in the alphabet."""
    squares, groups = F.lit(0.0), F.lit(-1)
    for group in GROUPS:
        fair = F.regexp_count(alphabet, F.lit(group)) * F.length(plain) / F.length(alphabet)
        squares += F.coalesce(F.try_divide(F.pow(F.regexp_count(plain, F.lit(group)) - fair, F.lit(2.0)), fair), F.lit(0.0))
        groups += (fair > 0).cast("int")
    return _z(squares, groups)


def _improbable(symbols: Column, size: Column, groups: Column) -> Column:
    """The evidence from a string's symbols, numbered from 1 to ``size``, and from
    the balance of their ``groups``."""
    length = F.size(symbols).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    squares = total(F.transform(F.array_distinct(symbols), lambda s: F.pow(
        F.size(F.filter(symbols, lambda other: other == s)).cast("double"), F.lit(2.0))))
    uniform = _z(squares * size / length - length, size - 1)

    centred = F.transform(symbols, lambda s: s - (size + 1) / 2)
    pairs = F.zip_with(F.slice(centred, F.lit(1), F.size(centred) - 1),
                       F.slice(centred, F.lit(2), F.size(centred) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))).cast("double")
    runs = (changes - (length - 1) / 2) / (F.sqrt(length - 1) / 2)
    variance = (size * size - 1) / 12
    serial = total(F.transform(pairs, lambda p: p["a"] * p["b"])) / (variance * F.sqrt(length - 1))

    # The runs and the serial test see much the same, so the stronger counts.
    z = _z(F.pow(F.greatest(uniform, groups, F.lit(0.0)), F.lit(2.0))
           + F.pow(F.greatest(F.abs(runs), F.abs(serial)), F.lit(2.0)), 2)
    improbable = F.log10(1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3.0))))
    return F.least(F.floor(10 * improbable), F.lit(BINS)).cast("int")


def _length_class(span: Column) -> Column:
    length = span["end"] - span["start"]
    return F.size(F.filter(F.array(*map(F.lit, LENGTHS)), lambda least: least <= length))


def dismissal_bars(tested: DataFrame) -> dict[int, int]:
    """Per length class, the evidence from which strings are dismissed, by the
    step-up rule of Benjamini and Hochberg on counts per bin."""
    each = tested.select(F.explode("tested").alias("t")).select(
        _length_class(F.col("t")).alias("class"), "t.evidence")
    counts = each.groupBy("class", "evidence").agg(F.count("*").alias("n"))
    one = Window.partitionBy("class")
    above = F.sum("n").over(one.orderBy(F.desc("evidence")))
    holds = F.pow(F.lit(10.0), -F.col("evidence") / 10) <= FALSE_DISMISSALS * above / F.sum("n").over(one)
    bars = counts.withColumn("holds", holds).where("holds").groupBy("class").agg(F.min("evidence").alias("bar"))
    return {row["class"]: row["bar"] for row in bars.collect()}  # a row per length class


def _labelled(spans: Column, kind: str, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"),
        F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")).alias("label")))


def _joined(*spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.concat(*spans)), lambda s: s["label"]), ",")


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: counts of each known kind, a digest of their
    spans, and ``spans``, all spans as ``kind:start:end`` by start.

    A null text is an empty one.  Known spans always stay; strings that look
    random are added where they don't overlap one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", *(c.alias(kind) for kind, c in known_spans(F.col("text")).items()),
        F.filter(matches(F.col("text"), CANDIDATE), lambda m: m["value"].rlike(MIXED[0]) & m["value"].rlike(MIXED[1])
                 ).alias("candidates"))
    known = F.concat(*KNOWN)
    free = F.filter("candidates", lambda c: ~F.exists(
        known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    tested = F.transform(free, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), evidence(c["value"]).alias("evidence")))
    found = materialize(docs.sparkSession, found.select("doc_id", *KNOWN, tested.alias("tested")))

    bars = dismissal_bars(found)
    limit = F.array(*(F.lit(bars.get(i + 1, BINS + 1)) for i in range(len(LENGTHS))))
    secret = F.filter("tested", lambda t: t["evidence"] < F.element_at(limit, _length_class(t)))
    base = [_labelled(F.col(kind), kind, i) for i, kind in enumerate(KNOWN)]
    return found.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KNOWN),
        F.sha2(_joined(*base), 256).alias("base_sha256"),
        _joined(*base, _labelled(secret, RANDOM, len(KNOWN))).alias("spans"))
