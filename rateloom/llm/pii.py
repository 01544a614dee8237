"""Personal data in texts: known forms, and what a tagger learns from them.

Patterns with checks find the usual forms.  A character tagger is trained on
their spans in a sample of documents, with the same data also written in looser
ways, and adds spans that the patterns miss.  Every kind contains a digit or an
``@``, so only the stretches around those characters are tagged.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import utf8
from rateloom.llm.tagger import PAD, Tagger, encode
from rateloom.session import materialize

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, REACH = 64, 32, 24  # characters; REACH on both sides of a trigger
SAMPLE = 1200  # documents to learn from, about
WINDOWS_AT_ONCE = 2048

_TRIGGER = re.compile(r"[0-9@]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, kind as in KINDS, end


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses, found from their ``@`` outwards: a long word without one
    costs nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, end))
        at = text.find("@", end)
    return found


def _is_ip(text: str) -> bool:
    """Whether no part is above 255.  A part may have any number of leading zeros."""
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def known_spans(text: str) -> list[Span]:
    """Spans of the known forms, by start and kind."""
    if not _TRIGGER.search(text):
        return []
    found = _emails(text)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of ``text`` within reach of a digit or an ``@``."""
    found: list[tuple[int, int]] = []
    for m in _TRIGGER.finditer(text):
        start, end = max(0, m.start() - REACH), min(len(text), m.end() + REACH)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def _windows(codes: np.ndarray) -> np.ndarray:
    """Overlapping windows over one stretch, the last one padded."""
    starts = range(0, max(len(codes) - STRIDE, 1), STRIDE)
    padded = np.concatenate([codes, np.full(WINDOW, PAD)])
    return np.stack([padded[s:s + WINDOW] for s in starts])


def _loosened(text: str, kind: int, draw: np.random.Generator) -> str:
    """The same datum as someone else might write it."""
    if KINDS[kind] == "phone":
        text = text.lstrip("+") if draw.random() < 0.6 else text
        return re.sub(r"[ ()-]+", draw.choice([" ", "-", "."]), text) if draw.random() < 0.6 else text
    if KINDS[kind] == "card":
        return draw.choice([" ", "-", "."]).join(re.findall(".{1,4}", _digits(text)))
    return text


def learn(texts: list[str], seed: int = 0) -> Tagger | None:
    """A tagger trained on the known spans of ``texts`` and loosened copies of
    them; none if there are no spans."""
    draw, windows, gold = np.random.default_rng(seed), [], []
    for text in texts:
        spans = known_spans(text)
        for start, end in _stretches(text):
            inside = [s for s in spans if start <= s[0] and s[2] <= end]
            for loosen in (False, True) if inside else (False,):
                written, tags, at = "", [], start
                for first, kind, last in inside:
                    if first >= at:
                        datum = text[first:last]
                        datum = _loosened(datum, kind, draw) if loosen else datum
                        written += text[at:first] + datum
                        tags += [0] * (first - at) + [kind + 1] * len(datum)
                        at = last
                written += text[at:end]
                tags += [0] * (end - at)
                cut = _windows(encode(written))
                windows.append(cut)
                gold.append(np.where(cut == PAD, 0, _windows(np.array(tags))))
    if not any(g.any() for g in gold):
        return None
    return Tagger(len(KINDS) + 1, seed=seed).fit(np.concatenate(windows), np.concatenate(gold))


def _plausible(text: str, kind: int) -> bool:
    digits = len(_digits(text))
    return {"email": "@" in text.strip("@"), "ip": False, "card": 14 <= digits <= 19,
            "phone": 10 <= digits <= 15}[KINDS[kind]]


def tagged_spans(tagger: Tagger | None, texts: list[str]) -> list[list[Span]]:
    """Spans of each text under the tagger.  The scores of overlapping windows
    are averaged, then each stretch is decoded as a whole."""
    found: list[list[Span]] = [[] for _ in texts]
    if tagger is None:
        return found
    stretches = [(i, a, b) for i, text in enumerate(texts) for a, b in _stretches(text)]
    cut = [_windows(encode(texts[i][a:b])) for i, a, b in stretches]
    if not cut:
        return found
    windows = np.concatenate(cut)
    scores = np.concatenate([tagger.emissions(windows[i:i + WINDOWS_AT_ONCE])[0]
                             for i in range(0, len(windows), WINDOWS_AT_ONCE)])
    at = 0
    for (i, start, end), own in zip(stretches, cut):
        total = np.zeros((len(own) * STRIDE + WINDOW, scores.shape[2]))
        seen = np.zeros((len(total), 1))
        for k in range(len(own)):
            total[k * STRIDE:k * STRIDE + WINDOW] += scores[at + k]
            seen[k * STRIDE:k * STRIDE + WINDOW] += 1
        at += len(own)
        tags = [0, *tagger.decode((total / np.maximum(seen, 1))[:end - start]), 0]
        edges = [j for j in range(1, len(tags)) if tags[j] != tags[j - 1]]
        for a, b in zip(edges, edges[1:]):
            if tags[a]:
                span = texts[i][start + a - 1:start + b - 1]
                left = len(span) - len(span.lstrip(" \t\r\n,;:"))
                span = span.strip(" \t\r\n,;:")
                if _plausible(span, tags[a] - 1):
                    first = start + a - 1 + left
                    found[i].append((first, tags[a] - 1, first + len(span)))
    return found


def all_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Known spans of each text, and all spans: the tagger adds those that
    overlap no known one."""
    out = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts)):
        known = known_spans(text)
        new = [t for t in tagged if not any(k[0] < t[2] and t[0] < k[2] for k in known)]
        out.append((known, sorted(known + new)))
    return out


def _level(sizes: list[int], total: int) -> float:
    """How much to take of each group, or all of a smaller one, to have ``total``."""
    for i, size in enumerate(sorted(sizes)):
        level = total / (len(sizes) - i)
        if size > level:
            return level
        total -= size
    return max(sizes)


def _groups(texts: pa.Array) -> pa.Array:
    """The kinds of known spans in each text, or one group for none."""
    found = [sorted({kind for _, kind, _ in known_spans(text)}) for text in _decoded(texts)]
    return pa.array([kinds or [len(KINDS)] for kinds in found], pa.list_(pa.int32()))


def examples(docs: DataFrame, sample: int = SAMPLE) -> list[str]:
    """About ``sample`` different texts with a digit or an ``@``, chosen by a
    hash of the text.  Texts with a known span of each kind, and texts without
    any, get equal shares, so that rare kinds are seen however many texts there
    are; a group smaller than its share is taken whole."""
    rows = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("hash"), "text")
    groups = F.arrow_udf(_groups, "array<int>").asNondeterministic()
    found = materialize(docs.sparkSession, rows.select("hash", groups(utf8("text")).alias("groups"))
                        .dropDuplicates(["hash"]).select("hash", F.explode("groups").alias("group")))
    sizes = {r["group"]: r["count"] for r in found.groupBy("group").count().collect()}  # a row per kind
    if not sizes:
        return []
    level = _level(list(sizes.values()), sample)
    share = F.element_at(F.create_map(*(F.lit(x) for g, n in sizes.items() for x in (g, level / n))), F.col("group"))
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    chosen = found.where(draw < share).select("hash").distinct().limit(2 * sample)
    texts = rows.join(F.broadcast(chosen), "hash", "left_semi").select("text").distinct()
    return sorted(r["text"] for r in texts.collect())


def train(docs: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """A tagger learned from :func:`examples` of ``docs``."""
    return learn(examples(docs, sample))


def _decoded(texts: pa.Array) -> list[str]:
    return [t.as_buffer().to_pybytes().decode("utf-8", "replace") for t in texts]


def _label(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """One row per document: counts of each known kind, a digest of their
    spans, and ``spans``, all spans as ``kind:start:end`` by start.

    Offsets are code points, the end exclusive.  A null text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(docs))

    def run(texts: pa.Array) -> pa.Array:
        rows = all_spans(shared.value, _decoded(texts))
        counts = [pa.array([sum(s[1] == kind for s in known) for known, _ in rows], pa.int64())
                  for kind in range(len(KINDS))]
        digests = [hashlib.sha256(_label(known).encode()).hexdigest() for known, _ in rows]
        return pa.StructArray.from_arrays(
            [*counts, pa.array(digests, pa.string()), pa.array([_label(s) for _, s in rows], pa.string())],
            [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    schema = ", ".join([*(f"n_{kind} bigint" for kind in KINDS), "base_sha256 string", "spans string"])
    udf = F.arrow_udf(run, schema).asNondeterministic()
    return docs.select("doc_id", udf(utf8("text")).alias("found")).select("doc_id", "found.*")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans by that
    of the first."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; a null
    text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train(docs))

    def run(texts: pa.Array) -> pa.Array:
        plain = _decoded(texts)
        return pa.array([mask(t, s) for t, (_, s) in zip(plain, all_spans(shared.value, plain))], pa.string())

    masked = F.arrow_udf(run, "string").asNondeterministic()(utf8("text"))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
