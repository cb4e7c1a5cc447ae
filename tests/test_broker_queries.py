"""Queries over raw broker records, on small made-up records with odd cases."""

import datetime as dt

from pyspark.sql import functions as F

from deliverlake.plans.broker import lifecycle_frame, merge_live_status, offset_spans, quarantine_frame
from deliverlake.sources.broker import RECORD_SCHEMA, captured_stream
from deliverlake.streaming.live import dedup_orders_frame, run_bounded

T0 = dt.datetime(2026, 3, 30, 12, 0)


def recs(spark, rows):
    """rows: (topic, partition, offset, payload text or bytes or None, broker_time)."""
    data = [
        (t, p, o, None, v.encode() if isinstance(v, str) else v, b or T0)
        for t, p, o, v, b in rows
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_quarantine_reasons(spark):
    # Made-up broken messages, one per reason.
    rows = [
        ("order_ready_events", 0, 0, None, None),
        ("order_ready_events", 0, 1, "", None),
        ("order_ready_events", 0, 2, "   ", None),
        ("order_ready_events", 0, 3, '{"timestamp":"2026-03-30T12:00:00Z",', None),
        ("order_ready_events", 0, 4, '[{"orderId":"o1"}]', None),
        ("order_ready_events", 0, 5, '{"OrderId":"o1","unknown":2}', None),
        ("order_ready_events", 0, 6, '{"orderId":"o1"}', None),
        ("not_a_topic", 0, 0, None, None),
    ]
    got = {(r.kafka_offset): r.reason for r in quarantine_frame(recs(spark, rows)).collect()}
    assert got == {0: "null", 1: "empty", 2: "empty", 3: "malformed", 4: "malformed", 5: "no_values"}


def t(minute):
    return f'"2026-03-30T12:{minute:02d}:00Z"'


def test_lifecycle_stages_and_status(spark):
    rows = [
        ("order_placed_events", 0, 0, f'{{"timestamp":{t(5)},"orderId":"o1","restaurantId":"late"}}', None),
        ("order_placed_events", 0, 1, f'{{"timestamp":{t(1)},"orderId":"o1","restaurantId":"r1"}}', None),
        ("order_placed_events", 0, 1, f'{{"timestamp":{t(1)},"orderId":"o1","restaurantId":"r1"}}', None),
        ("order_preparation_events", 0, 0, f'{{"orderId":"o1","prepStartTime":{t(3)}}}', None),
        ("order_ready_events", 0, 0, f'{{"orderId":"o1","pickupTime":{t(20)}}}', None),
        ("order_pickup_events", 0, 0, f'{{"orderId":"o1","pickupTime":{t(25)}}}', None),
        ("order_delivery_events", 0, 0, f'{{"orderId":"o1","actualDeliveryTime":{t(50)}}}', None),
        ("order_cancellation_events", 0, 0, f'{{"orderId":"o1","cancellationTime":{t(30)}}}', None),
        ("order_cancellation_events", 0, 1, f'{{"orderId":"o2","cancellationTime":{t(30)}}}', None),
        ("order_preparation_events", 0, 1, '{"orderId":"o3"}', None),
        ("order_preparation_events", 0, 2, '{"prepStartTime":"2026-03-30T12:00:00Z"}', None),
    ]
    df = recs(spark, rows).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    got = {r.orderId: r for r in lifecycle_frame(df).collect()}
    assert set(got) == {"o1", "o2", "o3"}
    o1 = got["o1"]
    assert o1.restaurantId == "r1" and o1.placed_at == dt.datetime(2026, 3, 30, 12, 1)
    assert o1.ready_at == dt.datetime(2026, 3, 30, 12, 20) and o1.status == "delivered"
    assert got["o2"].status == "cancelled" and got["o2"].restaurantId is None
    assert got["o3"].status == "open" and got["o3"].prep_started_at is None


def test_live_status_merge_is_idempotent_and_keeps_newest(spark):
    rows = [
        ("restaurant_status_events", 1, 0, '{"timestamp":"2026-03-30T12:00:00Z","restaurantId":"r1","capacity":5,"prepTime":7.5}', T0),
        ("restaurant_status_events", 1, 1, '{"timestamp":"2026-03-30T13:00:00Z","restaurantId":"r1","capacity":9}', T0),
        ("restaurant_status_events", 1, 2, '{"timestamp":"2026-03-30T13:00:00Z","restaurantId":"r1","capacity":8}', T0),
        ("restaurant_status_events", 1, 3, '{"restaurantId":"r2","capacity":1}', T0),
    ]
    first = recs(spark, rows)
    state, applied = merge_live_status(None, None, first)
    again, applied2 = merge_live_status(state, applied, first)
    older = recs(spark, [("restaurant_status_events", 1, 9, '{"timestamp":"2026-03-30T11:00:00Z","restaurantId":"r1","capacity":1}', T0)])
    third, _ = merge_live_status(again, applied2, older)
    for s in (state, again):
        r = s.collect()
        assert len(r) == 1 and r[0].capacity == 8 and r[0].updates == 3
    r = third.collect()[0]
    assert r.capacity == 8 and r.updates == 4


def test_first_arrival_dedup(spark, tmp_path):
    capture = str(tmp_path / "capture")
    b = dt.datetime(2026, 3, 30, 12, 1)
    def body(amount):
        return f'{{"timestamp":"2026-03-30T12:00:00Z","orderId":"o1","totalAmount":{amount}}}'

    rows = [
        ("order_placed_events", 1, 5, body(3.0), b + dt.timedelta(seconds=2)),
        ("order_placed_events", 0, 7, body(1.0), b),
        ("order_placed_events", 0, 8, body(2.0), b),
        ("order_placed_events", 0, 9, '{"timestamp":"2026-03-30T12:00:00Z","orderId":"o2","totalAmount":4.0}', b),
        ("order_placed_events", 0, 10, '{"timestamp":"2026-03-30T14:00:00Z","orderId":"o3"}', b),
    ]
    recs(spark, rows).write.parquet(capture)
    folder = str(tmp_path / "out")
    run_bounded(dedup_orders_frame(captured_stream(spark, capture)), folder)
    got = {r.orderId: r.totalAmount for r in spark.read.parquet(f"{folder}/table").collect()}
    assert got == {"o1": 1.0, "o2": 4.0}


def test_missing_offsets_within_and_between_blocks(spark):
    seen = [3, 4, 4, 7, 9, 10, 31, 32]
    spans = offset_spans(recs(spark, [("a", 0, o, None, None) for o in seen] + [("a", 1, 5, None, None), ("b", 0, 8, "x", None)]), block=10)
    gaps = spans.select("topic", "kafka_partition", F.inline("gaps")).collect()
    assert sorted(map(tuple, gaps)) == [("a", 0, 5, 6), ("a", 0, 8, 8), ("a", 0, 11, 30)]
    assert spans.agg(F.sum("records"), F.sum("rows")).first() == (9, 10)
