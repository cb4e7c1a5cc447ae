"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlake.llm.frames import materialize


def _hang(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang neighbours of every vertex ``a`` on the smallest vertex next to it.

    ``upward`` moves the larger neighbours, otherwise the smaller ones and the
    vertex itself move. Neither step ever separates or merges components.
    The minimum is pre-aggregated, and the join lets Spark split a vertex that
    holds a large part of the edges.
    """
    if upward:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every vertex that is not itself its component's smallest.

    ``edges`` has two columns of one ordered type; direction, repeats, self
    loops and nulls do not matter. Each pass hangs vertices on smaller
    neighbours, first the larger side and then the smaller, until every
    component is a star around its smallest vertex. The passes needed grow
    with the logarithm of the longest chain. Only a row count and a checksum
    reach the driver.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    seen = None
    while True:
        edges = materialize(_hang(_hang(edges, upward=True), upward=False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
