import math
import zlib
from collections import Counter, defaultdict

import xxhash

from deliverlake.llm import sharding


def test_shards_slots_and_growth(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 20)  # so that shards are numbered in several blocks
    rows = [(i * 7, f"text {i} é" if i % 5 else None, "x") for i in range(8000)] + [(7, "again", "x"), (None, "a", "y"), (None, "a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.shard_documents(docs, sharding.even_tree(40)).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(130 < len(s) < 280 for s in slots.values())
    assert 120 < sum(r.grown_shard == 40 for r in got) < 280
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    assert sharding.shard_documents(docs.limit(0), sharding.even_tree(40)).count() == 0


def test_weights_set_the_shares_and_confine_movement(spark):
    ids = spark.range(20000).withColumnRenamed("id", "doc_id")
    tree = [sharding.Shard(0, 0, 0), sharding.Shard(0, 0, 1), sharding.Shard(0, 1, 2), sharding.Shard(1, 2, 3, 3.0), sharding.Shard(1, 2, 4, 0.0)]
    heavier = [*tree[:3], tree[3]._replace(weight=4.0), tree[4]]
    both = sharding.place(sharding.place(ids, tree, "a"), heavier, "b").collect()
    assert abs(Counter(r.a for r in both)[3] - 10000) < 500 and not any(r.a == 4 for r in both)
    moved = [r for r in both if r.a != r.b]
    assert moved and all(r.b == 3 for r in moved)


def test_every_level_is_drawn_by_weighted_hashes(spark):
    """A plain descent of the tree. Spark's hash of two values seeds the second with the first."""
    tree = [sharding.Shard(s % 3, s % 9, s, 1.0 + s % 4) for s in range(27)]

    def draw(i, level, weights):
        seed = xxhash.xxh64_intdigest(i.to_bytes(8, "little", signed=True), 42)
        wait = lambda node: -math.log(((xxhash.xxh64_intdigest(f"{level} {node}", seed) >> 11) + 0.5) * 2.0**-53) / weights[node]
        return min(weights, key=wait)

    for row in sharding.place(spark.range(-50, 500).withColumnRenamed("id", "doc_id"), tree, "shard").collect():
        leaves = tree
        for depth, level in enumerate(sharding.LEVELS):
            weights = Counter()
            for leaf in leaves:
                weights[leaf[depth]] += leaf.weight
            chosen = draw(row.doc_id, level, weights)
            leaves = [leaf for leaf in leaves if leaf[depth] == chosen]
        assert row.shard == leaves[0].shard


def test_the_plan_does_not_grow_with_the_shards(spark):
    ids = spark.range(5).withColumnRenamed("id", "doc_id")

    def operations(shards):
        plan = sharding.place(ids, sharding.even_tree(shards), "shard")._jdf.queryExecution().analyzed().toString()
        return plan.count("xxhash64"), plan.count("(")

    assert operations(40) == operations(4000)
