"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size.  A document's expected number of copies rises
with its own weight, so that scraps are repeated less than whole texts, and is
such that its source's target is met: the whole part is certain, the fraction is
its inclusion probability in a sample.  The sample takes the documents with the
smallest ratio of random odds to inclusion odds until the source's target is met,
which keeps the size fixed and the draw fair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateloom.llm.common import WORD, summary_side
from rateloom.session import materialize

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)  # dealt to the sources in turn
WEIGHT_STEPS = 1000
HALF_WEIGHT = 100  # words of a document that weighs half as much as an endless one
BINS = 1 << 16  # of the sampling order; documents are told apart in one of them only


def word_count(text: str = "text") -> Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target size of each source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh :data:`WEIGHTS` in turn and
    share the total size by weight.  No target exceeds :data:`MAX_COPIES` times
    its source's size; what that leaves over is shared again by weight.
    """
    one = Window.partitionBy(F.lit(0))
    by_name = one.orderBy(F.col("source").asc_nulls_last())
    # Sources fill up in this order as the common level per unit of weight rises.
    by_room = one.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS))
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0))
    weighed = F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(one) - capped) / (F.sum("weight").over(one) - weighed)
    free = F.col("cap") >= F.col("weight") * F.col("level")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumns({"weight": weight, "cap": MAX_COPIES * F.col("source_size")})
        .withColumn("level", level)
        # The first source with room to spare has the right level; it falls after that.
        .withColumn("level", F.max(F.when(free, F.col("level"))).over(one))
        .select("source", "source_size", F.coalesce(
            F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")),
            F.col("cap").cast("double")).alias("target"))
    )


def document_weight(size: Column) -> Column:
    """Weight of a document by its words, from 1 to :data:`WEIGHT_STEPS`."""
    return F.greatest(F.lit(1), F.round(WEIGHT_STEPS * size / (size + HALF_WEIGHT))).cast("bigint")


def source_levels(sizes: DataFrame) -> DataFrame:
    """Each source's ``source_size``, ``target`` and ``level``: a document is
    expected as often as its weight times the level says, :data:`MAX_COPIES`
    times at most.  A null level stands for that maximum."""
    weighed = materialize(sizes.sparkSession, sizes.groupBy(
        "source", document_weight(F.col("size")).alias("own")).agg(F.sum("size").alias("size")))
    targets = source_targets(weighed).alias("targets")
    same = F.col("weighed.source").eqNullSafe(F.col("targets.source"))
    rows = weighed.alias("weighed").join(targets, same).select("weighed.*", "source_size", "target")
    # Documents reach the maximum from the heaviest on.
    heaviest = Window.partitionBy("source").orderBy(F.desc("own"))
    full = F.coalesce(F.sum("size").over(heaviest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("own") * F.col("size")).over(heaviest.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", F.try_divide(F.col("target") - MAX_COPIES * full, rest))
    return rows.groupBy("source", "source_size", "target").agg(
        F.max(F.when(F.col("level") * F.col("own") <= MAX_COPIES, F.col("level"))).alias("level"))


def _rank(draw: Column, inclusion: Column) -> Column:
    """The ranking ratio, random odds over inclusion odds, mapped from [0, inf)
    to [0, 1); null for documents that the sample can't take."""
    random, fair = draw * (1 - inclusion), (1 - draw) * inclusion
    return F.when(inclusion > 0, random / (random + fair))


def _cuts(dealt: DataFrame) -> DataFrame:
    """Where each source's sample ends: the bin, and the last rank taken in it,
    null if none is."""
    ranked = dealt.where("rank is not null")
    in_order = Window.partitionBy("source").orderBy("bin")
    bins = ranked.groupBy("source", "bin").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("inclusion")).alias("wanted"))
    bins = bins.withColumns({"taken": F.sum("size").over(in_order),
                             "wanted": F.round(F.sum("wanted").over(Window.partitionBy("source")), 3)})
    # Sizes are whole, so rounding can't put the end past the last document.
    last = bins.where(F.col("taken") >= F.col("wanted") - 0.5).groupBy("source").agg(
        F.min_by(F.struct("bin", (F.col("taken") - F.col("size")).alias("before"), "wanted"), "bin").alias("last"))
    last = summary_side(last.select("source", "last.*")).alias("last")
    same = F.col("ranked.source").eqNullSafe(F.col("last.source")) & (F.col("ranked.bin") == F.col("last.bin"))
    within = ranked.alias("ranked").join(last, same).groupBy(
        "ranked.source", "ranked.bin", "before", "wanted", "rank").agg(F.sum("size").alias("size"))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    error = F.abs(F.col("taken") - F.col("wanted"))
    return within.withColumn("taken", taken).groupBy("source", "bin").agg(
        F.min(F.struct(error.alias("error"), "rank")).alias("best"), F.first(F.col("wanted") - F.col("before")).alias("none")
    ).select("source", F.col("bin").alias("last bin"),
             F.when(F.col("best.error") <= F.col("none"), F.col("best.rank")).alias("last rank"))


def copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``rows`` (``doc_id``, ``source``, ``size``, others) with ``source_size``,
    ``target``, ``expected`` and ``copies``, how often the mix should take each
    row on average, and how often it does.

    The draw depends only on ``seed``, id and source, so reruns agree.  Rows
    alike in these are taken or left together; rows without an id are drawn
    apart, by their place in the table.  Rows of size 0 take no part in meeting
    a target.  Existing columns of the new names are replaced.
    """
    rows = rows.drop("source_size", "target", "expected", "copies")
    place = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    # 53 random bits, moved off 0 and 1.
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "source", F.lit(seed), place), 11)
    plan = summary_side(source_levels(rows)).alias("plan")
    same = F.col("rows.source").eqNullSafe(F.col("plan.source"))
    expected = F.when(F.col("target") > 0, F.least(
        F.lit(float(MAX_COPIES)), F.round(F.col("level") * document_weight(F.col("size")), 12))).otherwise(0.0)
    dealt = (
        rows.withColumn("draw", (bits + 0.5) / float(1 << 53)).alias("rows").join(plan, same)
        .select("rows.*", "source_size", "target", expected.alias("expected"))
        .withColumn("inclusion", F.col("expected") - F.floor("expected"))
        .withColumn("rank", _rank(F.col("draw"), F.col("inclusion")))
        .withColumn("bin", F.floor(F.col("rank") * BINS))
    )
    cuts = summary_side(_cuts(dealt)).alias("cuts")
    same = F.col("dealt.source").eqNullSafe(F.col("cuts.source"))
    sampled = (F.col("bin") < F.col("last bin")) | ((F.col("bin") == F.col("last bin")) & (F.col("rank") <= F.col("last rank")))
    taken = F.floor("expected") + F.coalesce(sampled, F.lit(False)).cast("int")
    return dealt.alias("dealt").join(cuts, same, "left").select("dealt.*", taken.cast("int").alias("copies")).drop(
        "draw", "inclusion", "rank", "bin")


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: its size, its source's size and target, and the
    words the mix takes of it, repeats counted."""
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    return copies(materialize(docs.sparkSession, sizes), seed).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies", "expected")


def remix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say,
    with its own columns only."""
    size = "words of the mixed text"
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return copies(rows, seed).where("copies > 0").select("row", times.alias(size)).select("row.*")
