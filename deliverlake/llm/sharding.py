"""Documents dealt to shards by a hierarchical weighted hash tree.

Shards sit in racks, racks in regions. A document draws a hash for every
region, scaled by the region's weight, and goes down the best one; then the
same among its racks and its shards. Where a document goes depends on its
``doc_id`` and the tree alone. A document only moves when a weight on a level
it passes changes, and then only into a subtree that grew or out of one that
shrank. A new shard opens a region of its own, so every other subtree keeps
its weight and documents move into the new shard only.

Each document also gets a slot in its shard, without gaps from zero. A shard is
numbered in blocks of documents, each starting where the earlier blocks end,
so no task ever orders a whole shard.

Defined results: null text has the fixed overhead as its size; rows with a null
or repeated ``doc_id`` share a shard and have slots of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverlake.llm.frames import let, table

SHARDS = 40
#: Bytes a stored document takes besides its text.
OVERHEAD = 16
BLOCK_ROWS = 50_000
LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards filled rack by rack and region by region."""
    return [Shard(s // (per_rack * racks_per_region), s // per_rack, s) for s in range(shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own."""
    return [*tree, Shard(*(max(level) + 1 for level in list(zip(*tree))[:3]), weight)]


def _nodes(tree: list[Shard], depth: int = 0) -> list[dict]:
    """The nodes of one level with their weights, and below each its own children."""
    below: dict[int, list[Shard]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            below.setdefault(leaf[depth], []).append(leaf)
    return [
        {"node": node, "name": f"{LEVELS[depth]} {node}", "weight": sum(leaf.weight for leaf in leaves)}
        | ({"below": _nodes(leaves, depth + 1)} if depth + 1 < len(LEVELS) else {})
        for node, leaves in sorted(below.items())
    ]


def place(docs: DataFrame, tree: list[Shard], column: str, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the shard of each document as ``column``.

    The tree is one constant in the plan, so the plan doesn't grow with the shards.
    """

    def best(nodes: Column) -> Column:
        """The node that wins: each one's wait is exponential with its weight as the rate."""

        def wait(node: Column, i: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, node["name"]), 11) + 0.5) * 2.0**-53
            return F.struct((-F.log(uniform) / node["weight"]).alias("wait"), i.alias("i"))

        return nodes[F.array_min(F.transform(nodes, wait))["i"]]

    level = "array<struct<node: int, name: string, weight: double{}>>"
    schema = level.format(", below: " + level.format(", below: " + level.format("")))
    region = let(F.from_json(F.lit(json.dumps(_nodes(tree))), schema), best)
    rack = let(region["below"], best)
    return docs.withColumn(column, let(rack["below"], best)["node"])


def with_slots(placed: DataFrame, ids: DataFrame, blocks: int) -> DataFrame:
    """Number the documents of each ``shard`` from zero.

    ``ids`` has ``doc_id`` and ``shard`` of the same rows, read without texts.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(blocks))
    counts = ids.withColumn("block", block).groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("block", block)
        .withColumn("rank", F.row_number().over(within))
        .join(starts, ["shard", "block"])
        .withColumn("slot", F.col("start") + F.col("rank") - 1)
        .drop("block", "rank", "start")
    )


def shard_documents(docs: DataFrame, tree: list[Shard], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size, checksum, shard, slot and the shard after one more is added, for every document."""
    content = F.coalesce(docs[text], F.lit("")).cast("binary")
    narrow = docs.select(
        docs[doc_id].alias("doc_id"),
        (F.octet_length(content) + OVERHEAD).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    ids = place(docs.select(docs[doc_id].alias("doc_id")), tree, "shard")
    placed = place(place(narrow, tree, "shard"), with_new_shard(tree), "grown_shard")
    return with_slots(placed, ids, math.ceil((docs.count() + 1) / (len(tree) * BLOCK_ROWS)))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document among ``SHARDS`` equal shards."""
    return shard_documents(table(spark, root, "documents"), even_tree(SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
