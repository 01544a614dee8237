"""Scoring texts by the likelihood of their subword lattices.

A word can be cut into pieces of an existing vocabulary in many ways.  Each
piece has a probability, and a word's is the sum over all its segmentations,
found by a forward recursion in log space.  The vocabulary's own scores give
the first weights; the learned documents then adjust them, and words they
contain also count as pieces of their own.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import in_fold, utf8
from rateloom.session import materialize

END = "\n"  # closes every text; no word can be equal to it
START = "▁"  # marks the first piece of a word
PRIOR = 1_000  # pieces that the vocabulary's own scores are worth

#: A word making up one in so many tokens, or more, is sent to every executor.
#: There can be no more such words than this.
FREQUENT = 500_000

#: Counts held by a Python worker before it hands them on.
HELD_COUNTS = 300_000


class Pieces:
    """Log-probabilities of subword pieces."""

    def __init__(self, log_p: dict[str, float]):
        self.log_p = log_p
        #: The same, with None for what only closes a piece.
        self.weights = {p[i:]: None for p in log_p for i in range(1, len(p))} | log_p

    def ending(self, text: str, end: int) -> list[tuple[int, float, str]]:
        """The pieces of ``text`` that end before position ``end``: where they
        start, their weight and text.  A character without a piece is spelt in
        bytes."""
        found, weigh = [], self.weights.get
        for start in range(end - 1, -1, -1):
            piece = text[start:end]
            weight = weigh(piece, 1.0)
            if weight is None:  # only longer pieces close like this
                continue
            if weight > 0:
                break
            found.append((start, weight, piece))
        if not found or found[0][0] != end - 1:
            spelt = (self.log_p[f"<0x{b:02X}>"] for b in text[end - 1].encode("utf-8", "replace"))
            found.append((end - 1, sum(spelt), ""))
        return found


class Lattice:
    """The lattice of one word after another.  A position depends only on the
    text before it, so what a word shares with the beginning of the last one is
    kept; words that come in order share most."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.text = ""
        self.steps: list[list[tuple[int, float, str]]] = []
        self.total = [0.0]

    def log_probability(self, word: str) -> float:
        """Log of the total weight of all segmentations of ``word``, by a
        forward recursion over its positions."""
        text, last, total = START + word, self.text, self.total
        shared, most = 0, min(len(text), len(last))
        while shared < most and text[shared] == last[shared]:
            shared += 1
        del self.steps[shared:], total[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            step = self.pieces.ending(text, end)
            self.steps.append(step)
            if len(step) == 1:
                total.append(total[step[0][0]] + step[0][1])
            else:
                ways = [total[start] + weight for start, weight, _ in step]
                top = max(ways)
                total.append(top + log(sum([exp(way - top) for way in ways])))
        self.text = text
        return total[-1]

    def expected(self, word: str) -> list[tuple[str, float]]:
        """How often each piece is used in ``word``, over all segmentations."""
        self.log_probability(word)
        steps, total = self.steps, self.total
        passed, used = [0.0] * len(steps) + [1.0], []
        for end in range(len(steps), 0, -1):
            if passed[end]:
                for start, weight, piece in steps[end - 1]:
                    share = passed[end] * exp(total[start] + weight - total[end])
                    passed[start] += share
                    used.append((piece, share))
        return used


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str) -> Pieces:
    """Pieces of a SentencePiece model.  Its scores rank the pieces from 0
    down; a piece's probability falls with its rank as word frequencies do."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i))}
    lowest = min(scores.values())
    scores |= {p: lowest for p in scores if p.startswith("<0x")}
    return _normalised({p: 1 / (3 - s) for p, s in scores.items()})


def _normalised(weights: dict[str, float]) -> Pieces:
    total = sum(weights.values())
    return Pieces({piece: log(w / total) for piece, w in weights.items()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of lower-cased words and ends, over all texts and over the
    learned ones; combined across texts before they leave the worker."""
    everywhere, learned = Counter(), Counter()

    def hand_on():
        words = list(everywhere)
        out = pa.RecordBatch.from_arrays([
            pa.array(words, pa.binary()).cast(pa.string()),
            pa.array([everywhere[w] for w in words], pa.int64()),
            pa.array([learned[w] for w in words], pa.int64()),
        ], ["word", "n", "learned"])
        everywhere.clear()
        learned.clear()
        return out

    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"].to_pylist()):
            words = [*text.as_buffer().to_pybytes().lower().split(), END.encode()]
            everywhere.update(words)
            if learn:
                learned.update(words)
            if len(everywhere) >= HELD_COUNTS:
                yield hand_on()
    yield hand_on()


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``learned`` over the columns ``text`` (bytes) and
    ``learn`` (whether the text may be learned from)."""
    return (
        texts.select("text", "learn")
        .mapInArrow(_count_words, "word string, n bigint, learned bigint")
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
    )


def adjust(pieces: Pieces, words: DataFrame) -> Pieces:
    """Weigh ``pieces`` anew by how often the learned words are expected to use
    them: one step of expectation-maximisation over the whole word table,
    smoothed by the present weights.  Every distinct word counts once, as the
    lattice is there for words that were never seen."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = Counter()  # no larger than the vocabulary
        lattice = Lattice(shared.value)
        for batch in batches:
            for word in batch["word"].to_pylist():
                for piece, times in lattice.expected(word):
                    used[piece] += times
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(used), pa.string()), pa.array(list(used.values()), pa.float64())],
            ["piece", "n"])

    counts = (
        words.where((F.col("learned") > 0) & (F.col("word") != END)).select("word")
        .mapInArrow(use, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    )
    used = {r["piece"]: r["n"] for r in counts.collect()}
    return _normalised({p: used.get(p, 0.0) + PRIOR * exp(w) for p, w in pieces.log_p.items()})


def score_words(words: DataFrame, pieces: Pieces, n: int, distinct: int) -> DataFrame:
    """``words`` with log10 probabilities: ``base`` by add-one counts, and
    ``score``, which mixes a word's own count with its lattice's likelihood."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def spell(column: pa.Array) -> pa.Array:
        lattice = Lattice(shared.value)
        return pa.array([lattice.log_probability(w) for w in column.to_pylist()], pa.float64())

    spelt = F.arrow_udf(spell, "double").asNondeterministic()("word")
    lattice = F.col("lattice") + log(max(distinct, 1))
    own = F.log(F.when(F.col("learned") > 0, F.col("learned")))  # null if never learned
    top = F.greatest(own, lattice)
    mixed = top + F.log(F.coalesce(F.exp(own - top), F.lit(0.0)) + F.exp(lattice - top))
    return words.withColumn("lattice", spelt).select(
        "word", "n", (F.col("learned") > 0).cast("int").alias("known"),
        F.log10((F.col("learned") + 1) / F.lit(float(n + distinct + 1))).alias("base"),
        ((mixed - log(max(n + distinct, 1))) / log(10)).alias("score"),
    )


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2,
                vocabulary: str | None = None) -> DataFrame:
    """One row per document with the log10 probability of its whole text under
    add-one word counts and under the lattice model, both learned without the
    held-out fold.

    A null text is an empty one: its only token is its end.  Repeated rows each
    get their own result.
    """
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), utf8("text").alias("text"),
        (~in_fold("doc_id", folds, held_out)).alias("learn"))
    words = materialize(  # in order, so that neighbours share parts of their lattices
        docs.sparkSession, count_words(texts).sortWithinPartitions("word"))
    n, distinct, tokens = words.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0),
        F.coalesce(F.sum("n"), F.lit(0))).first()
    pieces = adjust(load_pieces(vocabulary or default_vocabulary()), words)
    scored = materialize(docs.sparkSession, score_words(words, pieces, n, distinct))

    often = F.col("n") * FREQUENT >= tokens
    table = {r["word"].encode(): (r["known"], r["base"], r["score"])
             for r in scored.where(often).collect()}
    frequent = docs.sparkSession.sparkContext.broadcast(table)

    def split(column: pa.Array) -> pa.Array:
        """Per text: a row for all its frequent words, then one per rare word."""
        rows = []
        for text in column:
            tokens = Counter(text.as_buffer().to_pybytes().lower().split())
            tokens[END.encode()] += 1
            known, base, score, rare = 0, 0.0, 0.0, []
            for word, times in tokens.items():
                found = frequent.value.get(word)
                if found:
                    known += times * found[0]
                    base += times * found[1]
                    score += times * found[2]
                else:
                    rare.append({"word": word, "times": times})
            rows.append([{"word": None, "times": tokens.total(), "known": known, "base": base,
                          "score": score}, *rare])
        return pa.array(rows, pa.list_(pa.struct([
            ("word", pa.string()), ("times", pa.int64()), ("known", pa.int64()),
            ("base", pa.float64()), ("score", pa.float64())])))

    udf = F.arrow_udf(split, "array<struct<word string, times bigint, known bigint, "
                             "base double, score double>>").asNondeterministic()
    parts = texts.select("doc_id", "version", F.inline(udf("text")))
    # A text's own row matches no word; its key only spreads such rows.
    key = F.coalesce("word", F.concat(F.lit(" "), F.col("version").cast("string"),
                                      F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    whole = F.col("parts.word").isNull()
    rare = scored.where(~often).alias("rare")
    joined = parts.withColumn("key", key).alias("parts").join(
        rare, F.col("key") == F.col("rare.word"), "left")
    total = {
        c: F.sum(F.when(whole, F.col(f"parts.{c}")).otherwise(F.col("times") * F.col(f"rare.{c}")))
        for c in ("known", "base", "score")
    }
    copies = F.count_if(whole)
    summed = joined.groupBy("doc_id", "version").agg(
        copies.alias("copies"),
        (F.sum(F.when(whole, F.col("times"))) / copies).cast("bigint").alias("n_tokens"),
        (total["known"] / copies).cast("bigint").alias("n_known"),
        (total["base"] / copies).alias("base_score"), (total["score"] / copies).alias("score"))
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), "n_tokens", "n_known",
        F.lit(n).cast("bigint").alias("train_tokens"), "base_score", "score")
