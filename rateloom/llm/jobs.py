"""Ready-to-run jobs over a folder of tables: each takes ``(spark, root)`` and
returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rateloom.llm import (
    bpe, language, lattice, mixing, neardup, phrases, pii, quality, secrets, sharding, topk, urls, whitening,
)
from rateloom.llm.common import read_table

SHARDS = 8


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    return quality.judge(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's main language, inferred from its text."""
    return language.predict(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.round_trip(read_table(spark, root, "documents"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under two language models."""
    return lattice.score_texts(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near-duplicates, and whether it stays."""
    return neardup.components(read_table(spark, root, "documents")).drop("version")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.search(read_table(spark, root, "embeddings"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.scan(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.find(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return urls.judge(read_table(spark, root, "pages"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight main components of every vector, whitened."""
    return whitening.components(whitening.whiten(read_table(spark, root, "embeddings")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among eight, and with a ninth one added."""
    tree = sharding.even_tree(SHARDS)
    return sharding.deal(read_table(spark, root, "documents"), tree, sharding.extended(tree, SHARDS))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))
