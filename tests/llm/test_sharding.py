import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rateloom.llm import sharding


def shards(spark, tree, n=4000):
    return {r["id"]: r["shard"] for r in spark.range(n).withColumn("shard", sharding.shard_of("id", tree)).collect()}


def test_shards_fill_by_weight(spark):
    counts = Counter(shards(spark, {"a": {"b": {"0": 1, "1": 3}}, "c": {"d": {"2": 4}, "e": {"3": 0}}}, 16_000).values())
    assert set(counts) == {0, 1, 2}
    assert all(abs(counts[s] - n) < 300 for s, n in ((0, 2000), (1, 6000), (2, 8000)))


def test_a_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(8)
    before, after = shards(spark, tree), shards(spark, sharding.extended(tree, 8))
    moved = [i for i in before if before[i] != after[i]]
    assert {after[i] for i in moved} == {8}
    assert 350 < len(moved) < 540


def test_movement_stays_within_nodes_whose_weight_changes(spark):
    lighter = sharding.even_tree(8)
    lighter["region 0"]["rack 0"]["1"] = 0.5
    before, after = shards(spark, sharding.even_tree(8)), shards(spark, lighter)
    moves = {(before[i], after[i]) for i in before if before[i] != after[i]}
    # Out of the region, out of the rack, or out of the shard: never into it, nor between others.
    assert moves and all(source in (0, 1, 2, 3) for source, _ in moves)
    assert not any(target == 1 for _, target in moves)
    assert not any(source in (2, 3) and target in (0, 1) for source, target in moves)


def test_tree_without_weight(spark):
    with pytest.raises(ValueError):
        sharding.shard_of("id", {"a": {"b": {"0": 0}}})


def test_rows_of_any_kind_get_slots_without_gaps(spark, documents):
    texts = [None, "", "é", "x" * 100_000]
    docs = documents(*[(None if i % 3 == 0 else i % 50, texts[i % 4]) for i in range(400)])
    docs = docs.withColumn("slot", F.lit("other")).repartition(7)
    tree = sharding.even_tree(8)
    found = sharding.deal(docs, tree, sharding.extended(tree, 8)).collect()
    assert len(found) == 400
    by_shard = {}
    for r in found:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len({r["shard"] for r in found if r["doc_id"] is None}) == 1
    sizes = {((len((t or "").encode()) + 1), zlib.crc32((t or "").encode())) for t in texts}
    assert {(r["size"], r["text_crc32"]) for r in found} == sizes


def test_no_rows(spark, documents):
    tree = sharding.even_tree(2)
    assert sharding.deal(documents(), tree, tree).collect() == []


def test_written_shards_hold_all_documents(spark, documents, tmp_path):
    docs = documents(*[(i, str(i)) for i in range(50)])
    sharding.write_shards(docs, sharding.even_tree(4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {r["doc_id"]: int(r["shard"]) for r in back.collect()} == shards(spark, sharding.even_tree(4), 50)
