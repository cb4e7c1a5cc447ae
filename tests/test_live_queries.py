"""Live queries over small made-up broker captures: windows, lateness, clock checks and the join."""

import datetime as dt

from pyspark.sql import functions as F

from deliverlake.sources.broker import RECORD_SCHEMA
from deliverlake.streaming.live import (
    stream_active_couriers,
    stream_orders_per_restaurant_15min,
    stream_placed_delivered_join,
)

B = dt.datetime(2026, 3, 30, 12, 0)


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def capture(spark, folder, rows):
    """rows: (topic, offset, event dict as JSON text, broker_time)."""
    data = [(t, 0, o, None, v.encode(), b) for t, o, v, b in rows]
    spark.createDataFrame(data, RECORD_SCHEMA).write.parquet(f"{folder}/topic_messages.parquet")
    return folder


def order(ts, rid, amount, oid="o"):
    return f'{{"timestamp":"{iso(ts)}","orderId":"{oid}","restaurantId":"{rid}","totalAmount":{amount}}}'


def test_windows_count_kept_records_once(spark, tmp_path):
    t = "order_placed_events"
    rows = [
        (t, 0, order(B + dt.timedelta(minutes=1), "r1", 10.0), B + dt.timedelta(minutes=1)),
        (t, 0, order(B + dt.timedelta(minutes=1), "r1", 10.0), B + dt.timedelta(minutes=1)),  # replayed copy
        (t, 1, order(B + dt.timedelta(minutes=14), "r1", 5.0), B + dt.timedelta(minutes=15)),
        (t, 2, order(B + dt.timedelta(minutes=16), "r2", 7.0), B + dt.timedelta(minutes=16)),
        (t, 3, order(B + dt.timedelta(hours=3), "r1", 1.0), B + dt.timedelta(minutes=20)),  # clock 2h40 ahead
        (t, 4, '{"orderId":"x","restaurantId":"r1"}', B),  # no event time
        (t, 5, order(B + dt.timedelta(minutes=50), "r3", 2.0), B + dt.timedelta(minutes=50)),
    ]
    root = capture(spark, str(tmp_path), rows)
    got = stream_orders_per_restaurant_15min(spark, root).select(
        F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e"), "restaurantId", "orders", "amount"
    ).collect()
    start = int(B.replace(tzinfo=dt.timezone.utc).timestamp())
    want = {
        (start, "r1"): (1 + 1, 15.0),
        (start + 900, "r2"): (1, 7.0),
        (start + 2700, "r3"): (1, 2.0),
    }
    assert {(r.s, r.restaurantId): (r.orders, r.amount) for r in got} == want
    assert all(r.e - r.s == 900 for r in got)


def test_active_couriers_sliding_windows(spark, tmp_path):
    t = "partner_location_events"

    def ping(ts, pid):
        return f'{{"timestamp":"{iso(ts)}","partnerId":"{pid}"}}'

    rows = [
        (t, 0, ping(B + dt.timedelta(seconds=30), "c1"), B + dt.timedelta(seconds=31)),
        (t, 1, ping(B + dt.timedelta(seconds=90), "c2"), B + dt.timedelta(seconds=91)),
        (t, 2, ping(B + dt.timedelta(seconds=95), "c1"), B + dt.timedelta(seconds=96)),
        (t, 3, '{"timestamp":"2026-03-30T12:01:00Z"}', B),  # no courier
    ]
    root = capture(spark, str(tmp_path), rows)
    got = {r.s: r.couriers for r in stream_active_couriers(spark, root).select(F.unix_seconds("window_start").alias("s"), "couriers").collect()}
    m = int(B.replace(tzinfo=dt.timezone.utc).timestamp())
    # Windows [start, start + 5 min) for every minute start that covers a ping.
    want = {m - 240: 1, m - 180: 2, m - 120: 2, m - 60: 2, m: 2, m + 60: 2}
    assert got == want


def test_placed_delivered_join_within_three_hours(spark, tmp_path):
    def placed(ts, oid):
        return ("order_placed_events", f'{{"timestamp":"{iso(ts)}","orderId":"{oid}"}}', ts)

    def delivered(ts, oid, actual):
        return ("order_delivery_events", f'{{"timestamp":"{iso(ts)}","orderId":"{oid}","actualDeliveryTime":"{iso(actual)}"}}', ts)

    events = [
        placed(B, "o1"),
        delivered(B + dt.timedelta(minutes=40), "o1", B + dt.timedelta(minutes=45)),
        placed(B, "o2"),
        delivered(B + dt.timedelta(hours=4), "o2", B + dt.timedelta(hours=4)),  # outside 3 hours
        placed(B, "o3"),
        delivered(B - dt.timedelta(minutes=5), "o3", B),  # before placement
        placed(B, "o4"),
        delivered(B + dt.timedelta(minutes=10), "o4", B + dt.timedelta(minutes=10)),
        delivered(B + dt.timedelta(minutes=20), "o4", B + dt.timedelta(minutes=21)),  # a second delivery record
    ]
    rows = [(topic, i, body, b) for i, (topic, body, b) in enumerate(events)]
    root = capture(spark, str(tmp_path), rows)
    got = sorted((r.orderId, round(r.minutes, 6)) for r in stream_placed_delivered_join(spark, root).collect())
    assert got == [("o1", 45.0), ("o4", 10.0), ("o4", 21.0)]
