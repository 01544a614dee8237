"""Phrases whose words occur together more often than apart.

Only the longest windows of words are counted: every word with those that lead
on from it, padded where its piece of text ends.  A shorter phrase occurs as
often as all windows that begin with it, so a rollup over the windows' columns
gives the counts of all lengths.

Most windows occur once or twice.  So a window is also padded from the first word
on that makes it rare, which leaves the counts of all frequent phrases as they are
and few windows to shuffle.  Which runs of words are rare is found by counting
their hashes, longer ones only where the shorter ones within are frequent.  The
longest windows are padded last, once their counts are added up.

Counts leave a task packed: one row holds those of many runs or windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.llm.common import utf8
from rateloom.session import materialize

BREAKS = b".,;:!?\n\v\f\r"  # no phrase goes across one
LONGEST = 3  # words of a phrase
LEAST = 10  # occurrences of a phrase
COVERED = 50  # percent of a phrase's occurrences within one longer phrase that make it redundant
TOP = 2000
SHARES = 64  # parts of a language ranked apart before its best phrases are

CHUNK = 1 << 24  # bytes of text counted at once
#: Runs of words are counted by the first bits of a hash: a part, then a counter of
#: that part.  Runs that share a counter, or a bit of the final table, with a frequent
#: one pass for frequent, which costs work but changes no count.
PART_BITS, COUNTER_BITS, TABLE_BITS = 10, 24, 27
HELD_RUNS = 1 << 22  # runs of words combined before they leave a worker
FULL = 255  # where counters stop
#: Windows are dealt by bits of their first and second word's hash, so that those with
#: the same first word, which pack well together, share few parts.
FIRST_BITS, SECOND_BITS = 4, 3
HELD_WINDOWS = 1 << 20  # windows with repeats that a worker holds before it adds them up

_BREAK = b"\xff"  # no byte of UTF-8
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + _BREAK * len(BREAKS))

Batches = Iterator[pa.RecordBatch]


def _pack(data) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True) if len(data) else b""


def _unpack(data: pa.Scalar) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data.as_buffer()), "zstd").read()


def _chunks(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """The texts of each language joined to chunks, cut at breaks only."""
    def joined():
        for lang, texts in held.items():
            text, at = _BREAK.join(texts), 0
            while at < len(text):
                end = text.find(_BREAK, at + CHUNK)
                end = len(text) if end < 0 else end
                yield lang, text[at:end]
                at = end + 1

    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held[lang].append(text.as_buffer().to_pybytes().translate(_FOLDED))
            size += len(held[lang][-1])
        if size >= CHUNK:
            yield from joined()
            held, size = defaultdict(list), 0
    yield from joined()


def _numbered_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The different words of a text, and its words by number; -1 is a break, and
    the last."""
    text = b"\xff " + text.replace(_BREAK, b" \xff ") + b" \xff"
    whole = pa.Array.from_buffers(pa.string(), 1, [None, pa.py_buffer(np.array([0, len(text)], np.int32)), pa.py_buffer(text)])
    found = pc.ascii_split_whitespace(whole).flatten().dictionary_encode()
    return found.dictionary[1:], found.indices.to_numpy().astype(np.int64) - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads what tells numbers apart over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A hash for each word, and one for a break."""
    sums = np.array([*map(crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)), 0], np.uint64)
    return _mixed(sums | np.uint64(crc32(lang.encode()) << 32))


def _next(values: np.ndarray) -> np.ndarray:
    """Each place's next value; the last place, always a break, keeps its own."""
    return np.append(values[1:], values[-1:])


def _runs(hashes: np.ndarray, ids: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words from each word on: their hashes, and
    whether they lie within a piece."""
    last = run = hashes[ids]
    inside = whole = ids >= 0
    yield run, whole
    for _ in range(1, longest):
        last, inside = _next(last), _next(inside)
        run, whole = _mixed(run * np.uint64(3) + last), whole & inside
        yield run, whole


def _known(bits: np.ndarray, run: np.ndarray) -> np.ndarray:
    place = (run >> np.uint64(64 - TABLE_BITS)).view(np.int64)
    return bits[place >> 3] >> (place & 7) & 1 > 0


def _count_runs(length: int, least: int, bits) -> Callable[[Batches], Batches]:
    """Counts runs of ``length`` words by hash, if both runs within that are one
    word shorter are frequent; with runs of two words, all single words too.  A row
    holds the counts for one part, four bytes each: the distance from the counter
    before, and in the last eight bits how much to add."""
    def packed(counters, times):
        steps = np.diff(counters, prepend=np.uint32(0)) << np.uint32(8) | times
        return _pack(steps.view(np.uint8).reshape(-1, 4).T.tobytes())

    def combined(held):
        counters, times = np.unique(np.concatenate(held), return_counts=True)
        ends = np.searchsorted(counters, np.arange(1, 1 << PART_BITS, dtype=np.uint64) << np.uint64(COUNTER_BITS))
        counters = counters.astype(np.uint32) & np.uint32((1 << COUNTER_BITS) - 1)
        times = np.minimum(times, FULL).astype(np.uint32)
        parts = [(i, packed(c, t)) for i, (c, t) in enumerate(zip(np.split(counters, ends), np.split(times, ends))) if len(c)]
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())], ["part", "counts"])

    def run(batches):
        held, size = [], 0
        for lang, text in _chunks(batches):
            words, ids = _numbered_words(text)
            hashes = _word_hashes(lang, words)
            *_, (shorter, _), (found, counted) = _runs(hashes, ids, length)
            if length > 2:
                known = _known(bits.value, shorter)
                found = found[counted & known & _next(known)]
            else:
                often = np.minimum(np.bincount(ids[ids >= 0], minlength=len(words)), least)
                found = np.append(found[counted], np.repeat(hashes[:-1], often))
            held.append(found >> np.uint64(64 - PART_BITS - COUNTER_BITS))
            size += len(found)
            if size >= HELD_RUNS:
                yield combined(held)
                held, size = [], 0
        if size:
            yield combined(held)
    return run


def _add_up(least: int):
    """Adds up the counts for one part, in memory of a fixed size, and sets the
    bits of counters that reach ``least``."""
    def run(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        counters = np.zeros(1 << COUNTER_BITS, np.uint8)
        bits = np.zeros(1 << TABLE_BITS - PART_BITS, bool)
        for batch in batches:
            for counts in batch["counts"]:
                steps = np.frombuffer(_unpack(counts), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                at, more = np.cumsum(steps >> np.uint32(8), dtype=np.uint64), steps.astype(np.uint8)
                total = counters[at]
                counters[at] = total = total + np.minimum(more, FULL - total)
                bits[at[total >= min(least, FULL)] >> np.uint64(PART_BITS + COUNTER_BITS - TABLE_BITS)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
            ["part", "bits"])
    return run


def frequent_runs(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """Bits set for the hashes of all runs of 1 to ``longest`` words, at least 2,
    that occur ``least`` times or more."""
    bits = np.zeros((1 << PART_BITS, (1 << TABLE_BITS - PART_BITS) // 8), np.uint8)
    for length in range(2, max(2, longest) + 1):
        shorter = texts.sparkSession.sparkContext.broadcast(bits.ravel())
        counts = texts.mapInArrow(_count_runs(length, least, shorter), "part int, counts binary")
        rows = counts.groupBy("part").applyInArrow(_add_up(least), "part int, bits binary")
        for row in rows.collect():  # one row a part, 16 MB in all
            bits[row["part"]] |= np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _padded_windows(ids: np.ndarray, often: list[np.ndarray]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The different windows of 0, 1, 2, ... words before the padding, as columns of
    word numbers, and how often each occurs.  ``often`` tells for runs of 1, 2, ...
    words from each word on whether a window holds them."""
    rare = np.count_nonzero((ids >= 0) & ~often[0])
    yield [], np.array([rare] if rare else [], np.int64)
    at, size = np.flatnonzero(often[0]), len(ids)
    columns, before = [], np.zeros(len(at), np.int64)
    for length, goes_on in enumerate([*often[1:], np.zeros(size, bool)], 1):
        # One number for the window so far and its last word.
        number, longer = before * size + ids[at + length - 1], goes_on[at]
        ended, times = np.unique(number[~longer], return_counts=True)
        yield [*(c[ended // size] for c in columns), ended % size], times
        at, number = at[longer], number[longer]
        if length == 1:
            columns, before = [np.arange(size)], number
        else:
            numbers, before = np.unique(number, return_inverse=True)
            columns = [*(c[numbers // size] for c in columns), numbers % size]


def _count_windows(longest: int, bits) -> Callable[[Batches], Batches]:
    """Counts windows, and packs those of a part: their words, a line each, and
    how often each occurs."""
    def run(batches):
        for lang, text in _chunks(batches):
            words, ids = _numbered_words(text)
            hashes = _word_hashes(lang, words)
            often = []
            for length, (found, whole) in enumerate(_runs(hashes, ids, longest), 1):
                within = whole & often[-1] & _next(often[-1]) if often else whole
                often.append(within & _known(bits.value, found) if length < max(3, longest) else within)
            lines, counts, parts = [], [], []
            for columns, times in _padded_windows(ids, often):
                taken = [words.take(pa.array(c)) for c in columns] or [pa.array([""] * len(times), pa.string())]
                lines.append(pc.binary_join_element_wise(pc.binary_join_element_wise(*taken, " "), "", "\n"))
                counts.append(times)
                first, second = (hashes[c] for c in (columns[0], columns[:2][-1])) if columns else np.zeros((2, len(times)), np.uint64)
                parts.append(first >> np.uint64(64 - FIRST_BITS) << np.uint64(SECOND_BITS) | second & np.uint64((1 << SECOND_BITS) - 1))
            parts = np.concatenate(parts).astype(np.int64)
            if not len(parts):
                continue
            order = np.argsort(parts, kind="stable")
            lines, counts = pa.concat_arrays(lines).take(pa.array(order)), np.concatenate(counts)[order]
            _, starts, data = lines.buffers()
            starts = np.frombuffer(starts, np.int32)
            ends = np.cumsum(np.bincount(parts, minlength=1 << FIRST_BITS + SECOND_BITS))
            rows = [(part, _pack(data[starts[a]:starts[b]]), _pack(counts[a:b].tobytes()))
                    for part, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows), pa.string()),
                 *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary())))],
                ["lang", "part", "windows", "times"])
    return run


def _merge_windows(longest: int, least: int):
    """Adds up the counts of one part's windows, and pads the longest that are rare."""
    def added(tables):
        total = pa.concat_tables(tables).group_by("words", use_threads=False).aggregate([("n", "sum")])
        return total.select(["words", "n_sum"]).rename_columns(["words", "n"])

    def run(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        held, size, most = [], 0, HELD_WINDOWS
        for batch in batches:
            for lines, times in zip(batch["windows"], batch["times"]):
                words = pc.split_pattern(pa.array([_unpack(lines)[:-1]], pa.binary()).cast(pa.string()), "\n").flatten()
                held.append(pa.table({"words": words, "n": np.frombuffer(_unpack(times), np.int64)}))
                size += len(words)
                if size >= most:
                    held = [added(held)]
                    size = len(held[0])
                    most = max(HELD_WINDOWS, 2 * size)
        total = added(held)
        rare = pc.and_(pc.less(total["n"], least), pc.equal(pc.count_substring(total["words"], " "), longest - 1))
        padded = total.filter(rare)
        shorter = pc.list_element(pc.split_pattern(padded["words"], " ", max_splits=1, reverse=True), 0)
        total = added([total.filter(pc.invert(rare)), padded.set_column(0, "words", shorter)])
        words = pc.split_pattern(pc.if_else(pc.equal(total["words"], ""), None, total["words"]), " ")
        for part in pa.table({"words": words, "n": total["n"]}).to_batches(max_chunksize=HELD_WINDOWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0].as_py()] * len(part), pa.string()), *part.columns], ["lang", "words", "n"])
    return run


def windows(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """How often (``n``) windows of ``longest`` words ``w1``, ``w2``, ... occur per
    ``lang``; words past the end of a piece, or with which the window would occur
    fewer than ``least`` times, are null.  A window may have several rows."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("text"))
    bits = docs.sparkSession.sparkContext.broadcast(frequent_runs(texts, longest - 1, least))
    packed = texts.mapInArrow(_count_windows(longest, bits), "lang string, part int, windows binary, times binary")
    merged = packed.groupBy("lang", "part").applyInArrow(
        _merge_windows(longest, least), "lang string, words array<string>, n bigint")
    return merged.select("lang", *(F.get("words", F.lit(i)).alias(f"w{i + 1}") for i in range(longest)), "n")


def phrase_counts(counted: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``words`` (an array) and ``n`` of every phrase that occurs at
    least ``least`` times, up to the length of the windows ``counted``; no words
    stand for all windows of a language."""
    names = [c for c in counted.columns if c.startswith("w")]
    phrases = counted.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled up"))
    # A bit of the grouping id is set for each column that was summed over.
    length = len(names) - F.bit_count("rolled up")
    phrases = phrases.where("lang is not null").select("lang", F.slice(F.array(*names), F.lit(1), length).alias("words"), "n")
    padded = F.exists("words", lambda w: w.isNull())
    return phrases.where(~padded & ((F.col("n") >= least) | (F.size("words") == 0)))


def _cuts(words: Column, longest: int) -> Column:
    """Every way to cut a phrase in two."""
    ways = [F.when(F.size(words) > k, F.struct(
        F.lit(k).alias("k"), F.slice(words, 1, k).alias("head"),
        F.slice(words, k + 1, longest).alias("tail"))) for k in range(1, longest)]
    return F.array_compact(F.array(*ways))


def _slices(words: str, length: int) -> Column:
    """All runs of ``length`` successive words."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    return F.when(F.size(words) >= length, F.transform(starts, lambda at: F.slice(words, at + 1, F.lit(length)))
                  ).otherwise(F.array().cast("array<array<string>>"))


def scored(counts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of every phrase of
    several words in ``counts`` that no longer one covers; see :func:`collocations`."""
    phrases = counts.where(F.size("words") > 1)
    # Longer phrases give their counts to the phrases within them.
    inner = F.filter(F.concat(*(_slices("words", k) for k in range(2, longest + 1))), lambda w: F.size(w) < F.size("words"))
    longer = phrases.select("lang", F.explode(inner).alias("words"), F.col("n").alias("most"))
    longer = longer.groupBy("lang", "words").agg(F.max("most").alias("most"))
    kept = phrases.join(longer, ["lang", "words"], "left").where(
        F.col("most").isNull() | (100 * F.col("most") < COVERED * F.col("n")))

    cut = kept.select("lang", "words", F.col("n").alias("a"), F.explode(_cuts(F.col("words"), longest)).alias("cut"))
    cut = cut.select("lang", "words", "a", "cut.*")
    heads = counts.select("lang", F.col("words").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("words").alias("tail"), F.col("n").alias("r"))
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}  # products pass 64 bits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide["a"] * wide["a"], wide["l"] * wide["r"])
    each = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    return each.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language: ``lang``,
    ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its
    two parts), ``n`` (words of the language) and ``score``.

    The score is ``a * a / (l * r)`` in whole millionths, for the cut into two
    parts where it is least, the first such cut on a tie.  Phrases that occur
    fewer than ``least`` times are left out, and so are those with half of their
    occurrences or more within one longer phrase.  Equal scores are ordered by
    ``a``, then by phrase.  A null text is an empty one, a null language is
    ``und``.  Repeated documents all count.
    """
    counts = materialize(docs.sparkSession, phrase_counts(windows(docs, longest, least), least))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*best)
    ranked = scored(counts, longest).withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
