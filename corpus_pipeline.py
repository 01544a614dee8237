"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.llm import bpe, mixing, neardup, pii, quality
from rateloom.llm.common import prepare, read_table
from rateloom.session import fresh_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail no quality rule."""
    prepare(spark)
    judged = quality.ledger(docs.select(F.struct("*").alias("row"), "text"))
    return judged.where(quality.passes(quality.PROSE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, from a similarity of 0.8."""
    prepare(spark)
    return neardup.deduplicate(docs, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    prepare(spark)
    return _recounted(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    prepare(spark)
    return mixing.remix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the offsets of their pieces."""
    prepare(spark)
    return bpe.encode(docs).drop("text")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", tokenise),
]


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is one, set to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``root``.
    Results between stages are written to the cluster's shared folder."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        written = fresh_folder(spark, "corpus")
        stage(spark, docs, root).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
