"""Exact top-k search by inner product, reading sorted lists only.

Every dimension of a block of vectors is a list sorted by value, read from the
end that the query's sign prefers.  After each step, what has been read bounds
every score from below and above.  Reading ends for a query once few enough
vectors can still be among its best; their exact scores settle the order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 1024
QUERIES_PER_BLOCK = 1024
STEPS = (0.25, 0.5, 1.0)  # shares of the lists read before bounds are compared
NO_ID = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in steps of 1/1024, rounded down; short ones end in zeros."""
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column):
        row[:len(vector)] = np.floor(vector.values.to_numpy().astype(float) * 1024)
    return out


def best(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, the vectors that may be among its ``k``
    best, and their scores.  ``own`` marks vectors a query must not find."""
    order = np.argsort(-vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(len(vectors))[:, None], axis=0)
    falling = np.take_along_axis(vectors, order, axis=0)
    wanted = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
    left = np.arange(len(queries))
    for share in STEPS:
        read = max(1, math.ceil(share * len(vectors)))
        top, bottom = rank < read, rank >= len(vectors) - read

        def bound(unread_top, unread_bottom):
            seen = np.concatenate([np.where(top, vectors, unread_top),
                                   np.where(bottom, vectors, unread_bottom)], axis=1)
            scores = wanted[left] @ seen.T
            scores[own[left]] = -np.inf
            return scores

        lowest, highest = bound(falling[-1], falling[0]), bound(falling[read - 1], falling[-read])
        at = max(len(vectors) - k, 0)
        bar = np.partition(lowest, at, axis=1)[:, at]
        open_ = (highest >= bar[:, None]) & (highest > -np.inf)
        settled = (open_.sum(axis=1) <= 4 * k) | (share == 1.0)
        for i in np.flatnonzero(settled):
            found = np.flatnonzero(open_[i])
            yield left[i], found, vectors[found] @ queries[left[i]]
        left = left[~settled]
        if not len(left):
            return


def _search(k: int):
    def run(group: pa.Table) -> pa.Table:
        asks = group.filter(group["asks"]).combine_chunks()
        holds = group.filter(pa.compute.invert(group["asks"])).combine_chunks()
        out = {"query": [], "vec_id": [], "score": []}
        if len(asks) and len(holds):
            width = max(pa.compute.max(pa.compute.list_value_length(group["embedding"])).as_py(), 1)
            queries = _matrix(asks["embedding"].chunk(0), width)
            vectors = _matrix(holds["embedding"].chunk(0), width)
            ids = pa.compute.fill_null(holds["vec_id"], NO_ID).to_numpy()
            own = np.zeros((len(asks), len(holds)), bool)
            for i, (query, vector) in enumerate(zip(asks["vec_id"].to_pylist(), asks["embedding"])):
                # Alike rows share a block; a query skips one of them, itself.
                same = [j for j in np.flatnonzero(ids == query) if holds["embedding"][int(j)] == vector]
                own[i, same[:1]] = True
            names = asks["query"].to_pylist()
            for i, found, scores in best(queries, vectors, own, k):
                for j in np.lexsort((ids[found], -scores))[:k]:
                    out["query"].append(names[i])
                    out["vec_id"].append(int(ids[found[j]]))
                    out["score"].append(int(scores[j]))
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})
    return run


def search(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` best of all other rows for each row whose ``vec_id`` is
    divisible by ``every``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A score is the inner product of vectors in whole steps of 1/1024; ties go
    to the smaller id, a null id last.  Vectors that are null or hold null or
    non-finite components take no part; missing trailing components count as 0.
    Repeated rows are rows of their own, as queries and as results.
    """
    whole = whole_vectors(vectors).select("vec_id", "embedding")
    query = F.xxhash64("vec_id", "embedding")
    asked = whole.where(F.col("vec_id") % every == 0).groupBy("vec_id", "embedding").agg(
        F.count("*").alias("copies")).withColumn("query", query)
    n_vectors, n_queries = whole.count(), asked.count()
    v_blocks = max(1, math.ceil(n_vectors / CANDIDATES_PER_BLOCK))
    q_blocks = max(1, math.ceil(n_queries / QUERIES_PER_BLOCK))

    def every_block(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    columns = ["q", "v", "asks", "query", "vec_id", "embedding"]
    holds = whole.withColumns({"query": F.lit(0).cast("bigint"), "asks": F.lit(False),
                               "v": F.pmod(query, F.lit(v_blocks)).cast("int"), "q": every_block(q_blocks)})
    asks = asked.withColumns({"asks": F.lit(True), "q": F.pmod(F.col("query"), F.lit(q_blocks)).cast("int"),
                              "v": every_block(v_blocks)})
    found = holds.select(columns).union(asks.select(columns)).groupBy("q", "v").applyInArrow(
        _search(k), "query bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = asked.select("query", F.col("vec_id").alias("query_id"), "copies")
    return top.join(names, "query").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "query_id", "rank", F.nullif("vec_id", F.lit(int(NO_ID))).alias("vec_id"), "score")
