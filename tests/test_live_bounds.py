"""Live queries over the captured records of the test tables, within the bounds their lateness rules allow."""

from collections import defaultdict

from pyspark.sql import functions as F

from deliverlake.streaming.live import (
    PINGS,
    PLACED,
    stream_active_couriers,
    stream_dedup_orders,
    stream_orders_per_restaurant_15min,
    stream_placed_delivered_join,
    topic_events,
)

MIN = 60_000_000


def kept(spark, tables_dir, topic, fields):
    """Trusted records of a topic (copies once), with micros of event and broker time and lateness."""
    recs = spark.read.parquet(f"{tables_dir}/topic_messages.parquet")
    ev = topic_events(recs, topic, streaming=False)
    rows = ev.select(
        *fields,
        F.unix_micros("timestamp").alias("t"),
        F.unix_micros("broker_time").alias("b"),
        "kafka_partition",
        "kafka_offset",
    ).collect()
    return [(r, r.b - r.t <= 10 * MIN) for r in rows]


def test_orders_per_window_between_on_time_and_all(spark, tables_dir):
    rows = kept(spark, tables_dir, PLACED, ["restaurantId", "totalAmount"])
    lo, hi = defaultdict(int), defaultdict(int)
    for r, on_time in rows:
        key = (r.t // (15 * MIN) * (15 * MIN), r.restaurantId)
        hi[key] += 1
        lo[key] += on_time
    got = stream_orders_per_restaurant_15min(spark, tables_dir).select(
        F.unix_micros("window_start").alias("s"), F.unix_micros("window_end").alias("e"), "restaurantId", "orders"
    ).collect()
    seen = set()
    for g in got:
        key = (g.s, g.restaurantId)
        assert key not in seen and g.e - g.s == 15 * MIN
        seen.add(key)
        assert lo[key] <= g.orders <= hi[key]
    assert {k for k, v in lo.items() if v > 0} <= seen


def test_active_couriers_within_ten_percent(spark, tables_dir):
    rows = kept(spark, tables_dir, PINGS, ["partnerId"])
    on_time, every = defaultdict(set), defaultdict(set)
    for r, ok in rows:
        if r.partnerId is None:
            continue
        first = r.t // MIN * MIN - 4 * MIN
        for s in range(first, r.t + 1, MIN):
            if s <= r.t < s + 5 * MIN:
                every[s].add(r.partnerId)
                if ok:
                    on_time[s].add(r.partnerId)
    got = {g.s: g.couriers for g in stream_active_couriers(spark, tables_dir).select(F.unix_micros("window_start").alias("s"), "couriers").collect()}
    assert {s for s, v in on_time.items() if v} <= set(got)
    for s, c in got.items():
        assert len(on_time[s]) * 0.9 <= c <= len(every[s]) * 1.1


def test_dedup_orders_first_arrivals(spark, tables_dir):
    rows = kept(spark, tables_dir, PLACED, ["orderId", "totalAmount"])
    by_order = defaultdict(list)
    for r, ok in rows:
        if r.orderId is not None:
            by_order[r.orderId].append((r.b, r.kafka_partition, r.kafka_offset, r.totalAmount, ok))
    got = stream_dedup_orders(spark, tables_dir).select("orderId", "totalAmount").collect()
    ids = [g.orderId for g in got]
    assert {o for o, recs in by_order.items() if any(x[4] for x in recs)} <= set(ids)
    for g in got:
        first = min(by_order[g.orderId])
        if ids.count(g.orderId) == 1:
            assert g.totalAmount == first[3]


def test_join_pairs_within_three_hours(spark, tables_dir):
    placed = kept(spark, tables_dir, PLACED, ["orderId"])
    delivered = kept(spark, tables_dir, "order_delivery_events", ["orderId", "actualDeliveryTime"])
    by_order = defaultdict(list)
    for r, ok in placed:
        if r.orderId is not None:
            by_order[r.orderId].append((r.t, ok))
    possible, certain = defaultdict(int), defaultdict(int)
    for d, dok in delivered:
        for t, pok in by_order.get(d.orderId, []):
            if t <= d.t <= t + 180 * MIN:
                possible[(d.orderId, t)] += 1
                certain[(d.orderId, t)] += pok and dok
    got = defaultdict(int)
    for g in stream_placed_delivered_join(spark, tables_dir).select("orderId", F.unix_micros("placed_at").alias("t")).collect():
        got[(g.orderId, g.t)] += 1
    for k, n in got.items():
        assert certain[k] <= n <= possible[k]
    for k, n in certain.items():
        assert got[k] >= n
