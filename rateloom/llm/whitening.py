"""Whitening of vectors: the main components of their covariance, each scaled
to variance one.

The centred vectors are the rows of a distributed block matrix.  Its product
with itself gives the covariance, which is small enough to be decomposed on the
driver; its product with the whitening matrix projects every vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import numbered
from rateloom.llm.topk import whole_vectors
from rateloom.session import materialize

SCALE = 1024  # vectors are taken in whole steps of 1 / SCALE
LARGEST = float(1 << 52)  # components of more steps count as this many
COMPONENTS = 8
BLOCK_ROWS, BLOCK_VALUES = 256, 1 << 20  # least rows, and most numbers, of a block
WIDE = "decimal(38,0)"


def whole_steps(embedding: str = "embedding") -> Column:
    """A vector in whole steps, rounded down."""
    return F.transform(embedding, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))))


def _sums(rows: DataFrame) -> list[int]:
    """Exact sum of each dimension."""
    sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast(WIDE)).alias("sum"))
    return [int(r["sum"]) for r in sums.orderBy("at").collect()]  # a row per dimension


def _blocks(rows: DataFrame, means: np.ndarray, per_block: int) -> RDD:
    """The centred vectors as numbered blocks of ``per_block`` rows in the order
    of ``index``.  Rows of zeros, which change no product, fill up the last one."""
    shape = (per_block, len(means))

    def pack(group: pa.Table) -> pa.Table:
        vectors, index = group["x"].combine_chunks(), group["index"].to_numpy()
        held = np.arange(len(means)) < pa.compute.list_value_length(vectors).to_numpy()[:, None]
        values = np.zeros(held.shape)
        values[held] = vectors.flatten().to_numpy()
        block = np.zeros(shape)
        block[index % per_block] = values - means
        return pa.table({"block": [index[0] // per_block], "values": [block.tobytes("F")]})

    numbers = rows.withColumn("block", F.floor(F.col("index") / per_block))
    packed = materialize(rows.sparkSession, numbers.groupBy("block").applyInArrow(pack, "block bigint, values binary"))
    return packed.rdd.map(lambda r: (r["block"], DenseMatrix(*shape, np.frombuffer(r["values"]))))


def _scatter(blocks: RDD, count: int, per_block: int, width: int) -> np.ndarray:
    """The product of the centred vectors, stacked, with themselves.  Its middle
    dimension is split into blocks: every task multiplies its own, and only the
    small products come together."""
    tall = BlockMatrix(blocks.map(lambda b: ((b[0], 0), b[1])), per_block, width, count * per_block, width)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, count)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _projected(blocks: RDD, count: int, per_block: int, onto: np.ndarray) -> DataFrame:
    """``index`` and ``whitened``, the products of the vectors with ``onto``.

    Spark deals a product to tasks by the rows and columns of its blocks, so the
    blocks are laid out as a square, and ``onto`` is repeated along the diagonal."""
    (width, kept), side = onto.shape, math.isqrt(count - 1) + 1
    square = BlockMatrix(blocks.map(lambda b: (divmod(b[0], side), b[1])),
                         per_block, width, -(-count // side) * per_block, side * width)
    diagonal = blocks.context.range(side).map(lambda i: ((i, i), DenseMatrix(width, kept, onto.ravel("F"))))
    product = square.multiply(BlockMatrix(diagonal, width, kept, side * width, side * kept))

    def unpack(block):
        (row, column), values = block
        first = (row * side + column) * per_block
        return ((first + i, v) for i, v in enumerate(values.toArray().tolist()))

    return product.blocks.filter(lambda b: b[0][0] * side + b[0][1] < count).flatMap(unpack).toDF(
        "index bigint, whitened array<double>")


def _identity_error(projected: DataFrame, width: int) -> float:
    """Largest difference between the covariance of ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    found = projected.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))).alias(f"{i} {j}")
                            for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``whitened``, the vector's first ``components`` whitened
    components, for every vector, with ``explained`` (each component's share of
    the variance), ``n`` (number of vectors), ``deviation`` (see below) and
    ``identity_error`` (how far the covariance of all results is from the
    identity).

    Vectors are taken in whole steps (:func:`whole_steps`).  ``deviation`` is
    the exact sum over all dimensions of the squares of ``n * x - S``, where
    ``S`` sums the dimension over all vectors; null if 38 digits can't hold it.
    Vectors that are null or hold null or non-finite components are left out;
    missing trailing components count as 0.  Repeated rows all count.  Where
    fewer dimensions vary than ``components``, only as many are returned.
    """
    spark = vectors.sparkSession
    rows = numbered(whole_vectors(vectors).select("vec_id", whole_steps().alias("x")), "index")
    n, sums = rows.count(), _sums(rows)
    schema = f"vec_id bigint, n bigint, deviation {WIDE}, whitened array<double>, " \
             "explained array<double>, identity_error double"
    if not sums:
        return spark.createDataFrame([], schema)
    width, tasks = len(sums), spark.sparkContext.defaultParallelism
    per_block = max(1, min(max(BLOCK_ROWS, n // (4 * tasks)), BLOCK_VALUES // width))
    blocks, count = _blocks(rows, np.array([s / n for s in sums]), per_block), -(-n // per_block)

    covariance = _scatter(blocks, count, per_block, width) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions, total = values[::-1], directions[:, ::-1], float(np.trace(covariance))
    kept = min(components, int((values > total * width * np.finfo(float).eps).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    projected = _projected(blocks, count, per_block, directions[:, :kept] / np.sqrt(values[:kept]))
    projected = materialize(spark, projected.where(F.col("index") < n))

    def square(x: Column, total: Column) -> Column:
        off = F.coalesce(x, F.lit(0)).cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - total
        return F.try_multiply(off, off).try_cast(WIDE)

    squares = F.zip_with("x", F.array(*(F.lit(str(s)).cast(WIDE) for s in sums)), square)
    deviation = F.aggregate(squares, F.lit(0).cast(WIDE), lambda a, b: F.try_add(a, b).try_cast(WIDE))
    return rows.join(projected, "index").select(
        "vec_id", F.lit(n).cast("bigint").alias("n"), deviation.alias("deviation"), "whitened",
        F.array(*(F.lit(float(v / total)) for v in values[:kept])).alias("explained"),
        F.lit(_identity_error(projected, kept)).alias("identity_error"))


def components(whitened: DataFrame) -> DataFrame:
    """The result of :func:`whiten` with one row per vector and component,
    numbered from 1; a ``deviation`` that 64 bits can't hold is null."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return whitened.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error")
