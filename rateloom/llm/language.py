"""Language identification as inference of a mixture.

A language is a distribution over character trigrams.  A text is taken as a
mixture of languages: expectation-maximisation estimates how much of it each
language contributes, and a further language is only accepted if it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import in_fold, utf8

UNDETERMINED = "und"
FEATURES = 1 << 15  # hashed trigrams
SAMPLE_PER_LANGUAGE = 1500  # labelled texts to learn a language from, about
ROUNDS = 12  # of expectation-maximisation
SMOOTHING = 0.1
PENALTY = 3.0  # per further language, in units of log(number of trigrams)

_TO_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def trigrams(text: bytes) -> np.ndarray:
    """Hashed trigrams of the lower-cased text; ASCII characters other than
    letters count as one space each run."""
    plain = b" ".join(text.translate(_TO_LOWER).split()).decode("utf-8", "replace").lower()
    points = np.frombuffer(f" {plain} ".encode("utf-32-le"), np.uint32)
    mixed = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA6B)
             ^ points[2:] * np.uint32(0xC2B2AE35))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 15)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, one row per trigram and column per language."""

    languages: tuple[str, ...]
    log_p: np.ndarray

    def mixture(self, text: bytes) -> list[tuple[str, float]]:
        """Languages of ``text`` with their proportions, greatest first; none
        if it has no letter or no language was learned."""
        if not self.languages or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return []
        grams, counts = np.unique(trigrams(text), return_counts=True)
        counts = counts.astype(float)
        log_p = self.log_p[grams]
        single = counts @ log_p
        best, total = int(single.argmax()), counts.sum()
        # Trigrams overlap, so each character is counted three times.
        price = 3 * PENALTY * np.log(total + 1)
        p = np.exp(log_p)
        share, fit = _expectation_maximisation(p, counts)
        chosen, found, so_far = [best], np.ones(1), single[best]
        for other in np.argsort(-share):
            if fit - so_far <= price:  # no set of languages can earn its price
                break
            if other != best:
                trial, trial_fit = _expectation_maximisation(p[:, [*chosen, other]], counts)
                if trial_fit - so_far <= price:
                    break
                chosen, found, so_far = [*chosen, int(other)], trial, trial_fit
        order = np.argsort(-found, kind="stable")
        return [(self.languages[chosen[i]], float(found[i])) for i in order]


def _expectation_maximisation(p: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``p`` and the log-likelihood reached."""
    total, share = counts.sum(), np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(ROUNDS):
        share = share * ((counts / (p @ share)) @ p) / total
    return share, float(counts @ np.log(p @ share))


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of ``labelled``.

    The model is fitted on about ``per_language`` whole texts of each language,
    chosen by a hash of the text, so reruns choose the same ones.  Rows without
    text or language are ignored.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((FEATURES, 0)))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    grams = F.arrow_udf(_count_trigrams, "array<struct<gram int, n bigint>>")
    counts = (
        rows.where(draw < share[F.col("lang")])
        .select("lang", F.inline(grams(utf8("text"))))
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((FEATURES, len(languages)), SMOOTHING)
    column = counts["lang"].map(languages.index).to_numpy()
    np.add.at(table, (counts["gram"].to_numpy(), column), counts["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def _count_trigrams(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts:
        grams, counts = np.unique(trigrams(text.as_buffer().to_pybytes()), return_counts=True)
        found.append([{"gram": g, "n": n} for g, n in zip(grams.tolist(), counts.tolist())])
    return pa.array(found, pa.list_(pa.struct([("gram", pa.int32()), ("n", pa.int64())])))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``languages``, an array of (lang, share) from the greatest
    share down; empty for a text that is null or has no letter.  A column of
    that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def infer(texts: pa.Array) -> pa.Array:
        found = (shared.value.mixture(t.as_buffer().to_pybytes()) for t in texts)
        return pa.array([[{"lang": k, "share": s} for k, s in x] for x in found], kind)

    udf = F.arrow_udf(infer, "array<struct<lang string, share double>>")
    return docs.withColumn("languages", udf.asNondeterministic()(utf8(text)))


def predict(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """One row per document with its main language and that language's share,
    predicted from its text alone by a model that never saw the held-out fold."""
    fold = in_fold("doc_id", folds, held_out)
    found = identify(docs.select("doc_id", "text"), learn(docs.where(~fold)))
    main = F.get("languages", F.lit(0))
    return found.select(
        "doc_id", fold.alias("held_out"),
        F.coalesce(main["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages",
    )
