"""Near-duplicate documents, linked by the Jaccard similarity of their shingles.

1. Texts with the same set of shingles become one node.
2. Each set gets a signature of minima under :data:`COORDINATES` hash functions.
   Sets are posted under each pair of coordinate and value.  Two similar sets
   agree in at least :data:`MATCHES` coordinates, so it is enough to post a set
   under its rarest values and skip as many frequent ones as two sets may share
   without a match; text common to many documents is skipped that way.
3. Within a posting list, sets that agree often enough are joined to clusters.
4. Within a cluster, full sets are compared.  Confirmed links make up the
   components.

Lists and clusters are cut into blocks, and any two blocks of one meet in some
task, so none is ever held whole.  Sets already joined are not compared again,
and a group of copies yields a tree of links, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import utf8
from rateloom.llm.components import connected_components
from rateloom.session import materialize

SHINGLE = 5  # words
COORDINATES = 32
#: Sets with a similarity of 0.85 agree in fewer coordinates with a probability
#: below one in a million.
MATCHES = 16
LIST_BLOCK = 512  # signatures
CLUSTER_BLOCK = 96  # full sets

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SEEDS = np.random.default_rng(0).integers(0, 2**63, (COORDINATES, 1), np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of :data:`SHINGLE` lower-cased
    words; of all words as one run if there are fewer."""
    words = text.lower().split()
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.array([*map(xxhash.xxh3_64_intdigest, words)], np.uint64)
    runs = hashed[:1 - SHINGLE].copy()
    for i in range(1, SHINGLE):
        runs = runs * _MIX[0] ^ hashed[i:len(hashed) - SHINGLE + 1 + i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * _MIX[1])


def signature(found: np.ndarray) -> np.ndarray:
    """The least hash of the set in each coordinate."""
    mixed = (found[None, :] ^ _SEEDS) * _MIX[0]
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * _MIX[1]).min(axis=1) >> np.uint64(33)).astype(np.int32)


def _sign(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        found = shingles(text.as_buffer().to_pybytes())
        rows.append({
            "n_shingles": len(found),
            "node": xxhash.xxh3_64_intdigest(found.tobytes()) >> 1 if len(found) else None,
            "signature": signature(found).tolist() if len(found) else None})
    return pa.array(rows, pa.struct([("n_shingles", pa.int64()), ("node", pa.int64()),
                                     ("signature", pa.list_(pa.int32()))]))


def _version(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _meetings(block: Column, blocks: Column) -> Column:
    """All pairs of blocks, one's own included, in which ``block`` takes part."""
    return F.transform(F.sequence(F.lit(0), blocks - 1),
                       lambda other: F.struct(F.least(block, other), F.greatest(block, other)))


def _forest(similar: Callable[[int, np.ndarray], np.ndarray], size: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``size`` items that are connected by similarity.
    ``similar(i, others)`` tells which of ``others`` are similar to ``i``."""
    apart = np.arange(size)
    while len(apart):
        queue, apart = [int(apart[0])], apart[1:]
        while queue and len(apart):
            item = queue.pop()
            joined = similar(item, apart)
            for other in apart[joined].tolist():
                yield item, other
                queue.append(other)
            apart = apart[~joined]


def _link_groups(link: Callable[[pa.Table], Iterator[tuple[int, int]]]):
    """A function over batches sorted by ``key`` that links the nodes of each
    group; groups may span batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = table["key"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            yield edges(table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield edges([rest])

    def edges(groups) -> pa.RecordBatch:
        found = []
        for group in groups:
            if len(group) > 1:
                node = group["node"].to_pylist()
                found += [(node[i], node[j]) for i, j in link(group.combine_chunks())]
        a, b = zip(*found) if found else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _matching(group: pa.Table) -> Iterator[tuple[int, int]]:
    signatures = group["signature"].chunk(0).flatten().to_numpy().reshape(len(group), COORDINATES)
    return _forest(lambda i, others: (signatures[others] == signatures[i]).sum(axis=1) >= MATCHES,
                   len(group))


def _confirmed(percent: int):
    def link(group: pa.Table) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group["found"].chunk(0)]
        sizes = np.array([*map(len, sets)])
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        mine = np.zeros(len(numbers), np.int64)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own = numbers[starts[i]:starts[i] + sizes[i]]
            mine[own] = 1
            shared = np.add.reduceat(mine[numbers], starts)[others]
            mine[own] = 0
            return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

        return _forest(similar, len(group))
    return link


def _grouped(rows: DataFrame, link) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(
        _link_groups(link), "a bigint, b bigint")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets whose signatures agree often
    enough with another's, directly or through others."""
    posted = sets.select("node", F.posexplode("signature").alias("at", "value"))
    shared = posted.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1")
    postings = (
        posted.join(shared, ["at", "value"]).groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("n", "at", "value"))).alias("p"))
        # Of values shared with any set, this many must include a common one.
        .where(F.size("p") >= MATCHES)
        .select("node", F.explode(F.slice("p", F.lit(1), F.size("p") - (MATCHES - 1))).alias("p"))
    )
    blocks = F.ceil(F.col("p.n") / LIST_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = (
        postings.select("node", "p", F.explode(_meetings(block, blocks)).alias("meeting"))
        .join(sets.select("node", "signature"), "node")
        .select(F.xxhash64("p.at", "p.value", "meeting").alias("key"), "node", "signature")
    )
    return connected_components(_grouped(rows, _matching))


def confirm(clusters: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Components of the sets in ``clusters`` under links confirmed on full
    sets, which are made again from one text of each."""
    size = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = clusters.join(size, "component").join(sets.select("node", "version"), "node")
    whole = F.arrow_udf(
        lambda texts: pa.array([shingles(t.as_buffer().to_pybytes()).tobytes() for t in texts], pa.binary()),
        "binary").asNondeterministic()
    texts = docs.select(_version(docs).alias("version"), utf8("text").alias("text"))
    blocks = F.ceil(F.col("n") / CLUSTER_BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    rows = (
        texts.join(members, "version").select("component", "node", "n", whole("text").alias("found"))
        .select("component", "node", "found", F.explode(_meetings(block, blocks)).alias("meeting"))
        .select(F.xxhash64("component", "meeting").alias("key"), "node", "found")
    )
    return connected_components(_grouped(rows, _confirmed(percent)))


def components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: the size of its shingle set, its component (the
    smallest ``doc_id`` linked to it, directly or through others), and whether
    it is that document.

    Documents are linked if ``100 * intersection >= percent * union``, with
    ``percent`` at least 80.  A null text or one without words has no shingles
    and is its own component.  A null id is never the smallest while there is
    another; ``kept`` is false for it.  Repeated rows share their fate.
    """
    if percent < 80:
        raise ValueError("signatures are too short for a similarity below 80 percent")
    signed = F.arrow_udf(_sign, "n_shingles bigint, node bigint, signature array<int>")
    rows = materialize(docs.sparkSession, docs.select(
        "doc_id", _version(docs).alias("version"),
        signed.asNondeterministic()(utf8("text")).alias("s")).select("doc_id", "version", "s.*"))
    sets = materialize(docs.sparkSession, rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min("version").alias("version"),
        F.min("signature").alias("signature")))
    linked = confirm(candidate_clusters(sets), sets, docs, percent)
    firsts = linked.join(sets, "node").groupBy("component").agg(F.min("first").alias("linked_first"))
    named = (sets.select("node", "first").join(linked, "node", "left").join(firsts, "component", "left")
             .select("node", F.coalesce("linked_first", "first").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"), "version")


def deduplicate(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each component, of each null or wordless text
    too if its row is repeated.  Rows without an id stay if nothing with an id
    is linked to them."""
    found = components(docs, percent)
    key = "version of the row"
    stay = found.where(F.col("kept") | F.col("component_id").isNull()).select(F.col("version").alias(key))
    return docs.withColumn(key, _version(docs)).join(stay.distinct(), key, "left_semi").dropDuplicates([key]).drop(key)
