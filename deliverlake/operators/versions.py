"""Picking the current version of re-sent entities and events.

Producers re-send orders and re-announce restaurants, customers and dishes
with new values. The current version of a key is the row that sorts last by
an ordering (usually the event time, nulls oldest). It is found with a
grouped ``max`` over a struct ``(ordering..., row)``: Spark merges partial
maxima inside each partition before the shuffle, so a key holding a large
share of the rows never lands whole in one task, and ties are broken by the
rest of the row, which makes the result deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    extra_aggs: dict[str, Column] | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (struct comparison, nulls smallest).

    ``extra_aggs`` maps names to further aggregates over each key's rows, appended as columns.
    """
    cols = df.columns
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        df = df.where(cond)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"))
    extra = dict(extra_aggs or {})
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_best"), *[a.alias(n) for n, a in extra.items()])
    return agg.select(*[F.col(f"_best._row.`{c}`").alias(c) for c in cols], *extra)


def current_orders(orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current version of each order: latest ``timestamp`` (null oldest), ties to the larger ``totalAmount``.

    Rows with a null ``orderId`` are dropped. ``columns`` names what a query
    needs (all columns when None); only those, the key and the ordering columns
    are read and shuffled. Versions still tied are told apart by the carried
    columns, so queries that carry different ones may pick different versions.
    """
    keep = list(dict.fromkeys(["orderId", "timestamp", "totalAmount", *(columns or orders.columns)]))
    return latest_by_key(orders.select(*keep), ["orderId"], [F.col("timestamp"), F.col("totalAmount")])


def current_entities(df: DataFrame, columns: Sequence[str] | None = None, key: str = "id") -> DataFrame:
    """The latest announcement per id (latest ``timestamp``, null oldest), with only ``columns`` read if given."""
    keep = list(dict.fromkeys([key, "timestamp", *(columns or df.columns)]))
    return latest_by_key(df.select(*keep), [key], [F.col("timestamp")])
