"""Filtering URLs by rules, and by the words in their hosts and paths.

Rules decide what they fit.  For the rest, names that were written together are
split into words, and a naive Bayes model weighs the words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import utf8
from rateloom.session import materialize

#: Verdict and rule: a host with its subdomains, and how the path starts.
RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)

#: Words that mark a host as unwanted where they stand on their own.  Such
#: hosts are the blocked examples that the model learns from.
UNWANTED = frozenset(
    "adult ads bet bets betting casino escort gambling lottery pills poker porn spam viagra xxx".split()
)

#: Only words making up one in so many of all words, or more, are told apart;
#: there can be no more of them than this.
FREQUENT = 200_000
LONGEST = 24  # letters of a word
HELD_COUNTS = 300_000
NUMBER = "#"

_TAGS = re.compile(rb"<(script|style)\b.*?</\1>|<[^>]*>", re.S | re.I)
_NAMES = re.compile(r"[^\W\d_]+|\d+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path after it, both
    empty without one."""
    text = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()),
            F.regexp_extract(text, parts, 2))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-cased words of visible page text and of URLs, combined before they
    leave the worker."""
    counts = Counter()

    def hand_on():
        out = pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for page, url in zip(batch["html"], batch["url"]):
            text = _TAGS.sub(b" ", page.as_buffer().to_pybytes()) + b" " + url.as_buffer().to_pybytes()
            counts.update(_NAMES.findall(text.decode("utf-8", "replace").lower()))
        if len(counts) >= HELD_COUNTS:
            yield hand_on()
    yield hand_on()


def learn_words(pages: DataFrame) -> Words:
    """Probabilities of the frequent words of all pages."""
    counts = materialize(pages.sparkSession, (
        pages.select(utf8("html").alias("html"), utf8("url").alias("url"))
        .mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = counts.where((F.col("n") * FREQUENT >= total) & (F.length("word") <= LONGEST))
    return Words({r["word"]: log(r["n"] / total) for r in often.collect()}, total)


class Words:
    """Splits names into words by their probabilities."""

    def __init__(self, log_p: dict[str, float], total: int):
        self.log_p, self.total = log_p, total
        self.split = lru_cache(100_000)(self._split)

    def __reduce__(self):
        return Words, (self.log_p, self.total)

    def _split(self, name: str) -> tuple[str, ...]:
        """The most probable words that make up ``name``.  An unknown word is
        ten times less likely with each letter."""
        best, came = [0.0], [0]
        for end in range(1, len(name) + 1):
            ways = []
            for start in range(max(0, end - LONGEST), end):
                word = name[start:end]
                unknown = -log(self.total + 1) - (end - start) * log(10)
                ways.append((best[start] + self.log_p.get(word, unknown), start))
            score, start = max(ways)
            best.append(score)
            came.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[came[end]:end])
            end = came[end]
        return tuple(reversed(words))

    def tokens(self, host: str, path: str, unwanted: frozenset[str] = UNWANTED) -> list[str]:
        """Words of a URL, those of its host marked; numbers are not told apart,
        nor are unknown words unless they are ``unwanted``."""
        found = []
        for mark, text in (("host:", host), ("path:", path)):
            for name in _NAMES.findall(text.lower()):
                words = (NUMBER,) if name.isdigit() else self.split(name)
                found += [mark + (w if w in self.log_p or w == NUMBER or w in unwanted else "?") for w in words]
        return found


def _weights(tokenised: DataFrame, unwanted: frozenset[str]) -> tuple[float, dict[str, float]]:
    """Multinomial naive Bayes: how much each token, and the classes' sizes,
    speak for blocking.  Examples are told by ``unwanted`` words that
    stand alone in a host.  Hosts that only have one within a joined name are
    examples of neither class; tokens seen in no example are left out."""
    def any_of(words: Column | str, mark: str = "") -> Column:
        return F.arrays_overlap(words, F.array(*(F.lit(mark + w) for w in sorted(unwanted))))

    alone, joined = any_of(F.split("host", r"[^\p{L}]+")), any_of("tokens", "host:")
    marked = tokenised.withColumn("bad", F.when(alone, True).when(~joined, False)).where("bad is not null")
    bad, good = marked.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    counts = marked.select("bad", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
    all_bad, all_good = (sum(r[c] for r in counts) + len(counts) for c in ("bad", "good"))
    return log((bad + 1) / (good + 1)), {
        r["token"]: log((r["bad"] + 1) / all_bad) - log((r["good"] + 1) / all_good) for r in counts}


def judge(pages: DataFrame, unwanted: frozenset[str] = UNWANTED) -> DataFrame:
    """One row per page: host, path, the rule that fits (null if none), and the
    verdict, ``allow`` or ``block``, by that rule or else by the words.
    ``block_score`` is the words' log odds for blocking, learned from hosts with and
    without ``unwanted`` words.

    A null URL, or one without ``://``, has an empty host and path; no word
    speaks for blocking it.
    """
    spark = pages.sparkSession
    words = spark.sparkContext.broadcast(learn_words(pages))
    host, path = host_and_path(F.col("url"))

    def tokenise(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([words.value.tokens(h, p, unwanted) for h, p in zip(hosts.to_pylist(), paths.to_pylist())],
                        pa.list_(pa.string()))

    split = F.arrow_udf(tokenise, "array<string>").asNondeterministic()
    tokenised = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "tokens", split("host", "path"))
    tokenised = materialize(spark, tokenised)
    prior, weights = _weights(tokenised, unwanted)
    shared = spark.sparkContext.broadcast(weights)

    def weigh(rows: pa.Array) -> pa.Array:
        return pa.array([prior + sum(shared.value.get(t, 0.0) for t in tokens) for tokens in rows.to_pylist()], pa.float64())

    scored = tokenised.withColumn("block_score", F.arrow_udf(weigh, "double").asNondeterministic()("tokens"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"))
    by_words = F.when((F.col("block_score") > 0) & (F.size("tokens") > 0), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, by_words).alias("verdict"), "block_score")
