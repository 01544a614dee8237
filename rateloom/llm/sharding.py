"""Dealing documents to shards by a weighted hash tree.

The tree's levels are regions, racks and shards; a node weighs as much as the
shards below it.  A document descends from the root: at every node each child
draws a number from the document's id and its own name, and the draw weighs in
as the child does.  When a weight changes, documents move only into or out of
the nodes above it: all other draws stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.common import numbered, utf8

#: A shard's weight, or the nodes below a region or rack, by name.
Tree = dict[str, "float | Tree"]

SHARDS_PER_RACK, RACKS_PER_REGION = 2, 2


def even_tree(shards: int) -> Tree:
    """Regions of racks of ``shards`` shards of equal weight, filled in turn."""
    tree: Tree = {}
    for shard in range(shards):
        rack, region = shard // SHARDS_PER_RACK, shard // (SHARDS_PER_RACK * RACKS_PER_REGION)
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[str(shard)] = 1.0
    return tree


def extended(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own, so that documents
    move into it and between no others."""
    return tree | {f"region of {shard}": {f"rack of {shard}": {str(shard): weight}}}


def _weight(node: float | Tree) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: str, name: str, weight: float) -> Column:
    """An exponential variable with rate ``weight``: the least of several is each
    one's in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(name)), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def shard_of(key: str, tree: Tree) -> Column:
    """The shard (int) of each value of the column ``key``.  Nodes without
    weight take nothing.  Null is a value like others."""
    children = {name: node for name, node in tree.items() if _weight(node) > 0}
    if not children:
        raise ValueError("no shard has a weight")

    def below(name: str) -> Column:
        node = children[name]
        return shard_of(key, node) if isinstance(node, dict) else F.lit(int(name))

    first, *others = children
    if not others:
        return below(first)
    least = F.array_min(F.array(*(F.struct(_draw(key, name, _weight(node)).alias("draw"), F.lit(i).alias("child"))
                                  for i, (name, node) in enumerate(children.items()))))["child"]
    found = F.when(least == 0, below(first))
    for i, name in enumerate(others, 1):
        found = found.when(least == i, below(name))
    return found


def deal(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """One row per document: ``size`` (bytes of its text as UTF-8, plus 1), the
    text's ``text_crc32``, its ``shard`` in ``tree``, its ``slot`` there (0, 1,
    2, ... without gaps) and ``grown_shard``, its shard in the tree ``grown``.

    Only ``doc_id`` and the tree decide on the shard, so documents with the same
    id, or none, share one.  A null text has no bytes.
    """
    placed = docs.select(
        "doc_id", (F.octet_length(utf8("text")) + 1).cast("bigint").alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of("doc_id", tree).alias("shard"), shard_of("doc_id", grown).alias("grown_shard"))
    return numbered(placed, "slot", ("shard",)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, tree: Tree, folder: str) -> None:
    """Write ``docs`` to a new ``folder``, one subfolder ``shard=N`` per shard.
    Each task writes to the shards of its own rows, so none writes a whole shard.
    A column ``shard`` of ``docs`` is replaced."""
    docs.withColumn("shard", shard_of("doc_id", tree)).write.partitionBy("shard").parquet(folder)
