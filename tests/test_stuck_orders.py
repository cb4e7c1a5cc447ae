"""Alerts for orders that nobody picks up or cancels, against plain bookkeeping."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deliverlake.sources.broker import RECORD_SCHEMA
from deliverlake.streaming.alerts import PLACED, order_events, stream_stuck_orders

B = dt.datetime(2026, 3, 30, 12, 0)
PICKED, CANCELLED = "order_pickup_events", "order_cancellation_events"


def minutes(n):
    return B + dt.timedelta(minutes=n)


def write(spark, root, rows, start=0):
    """rows: (topic, order, event minute, broker minute); made-up events."""
    text = lambda o, m: f'{{"timestamp":"{minutes(m):%Y-%m-%dT%H:%M:%SZ}","orderId":"{o}","restaurantId":"r{o}"}}'.encode()
    data = [(t, 0, start + i, None, text(o, m), minutes(b)) for i, (t, o, m, b) in enumerate(rows)]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/topic_messages.parquet")


def test_alerts_over_several_runs(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    alerts = lambda: sorted((r.orderId, r.m) for r in stream_stuck_orders(spark, root, out).select("orderId", ((F.unix_micros("placed_at") - int(B.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)) / 6e7).cast("int").alias("m")).collect())
    write(spark, root, [
        (PLACED, "waits", 0, 0), (PLACED, "waits", 3, 3), (PLACED, "waits", 3, 3),
        (PLACED, "picked", 0, 0), (PICKED, "picked", 45, 45),
        (PLACED, "late", 0, 0), (PICKED, "late", 46, 46),
        (CANCELLED, "cancelled", 4, 4), (PLACED, "cancelled", 5, 5),
        (PLACED, "ahead", 62, 1), (PLACED, "stale", 0, 11), (PICKED, "never placed", 1, 1),
        (PLACED, "next", 50, 50),
    ])
    assert alerts() == []  # no timer is due: the watermark is 70 minutes behind
    write(spark, root, [(PLACED, "other", 130, 130)], 100)
    assert alerts() == [("late", 0), ("waits", 0)]
    write(spark, root, [(PLACED, "waits", 131, 131), (PICKED, "next", 94, 95), (PLACED, "other", 300, 300)], 200)
    assert alerts() == [("late", 0), ("other", 130), ("waits", 0)]
    assert alerts() == [("late", 0), ("other", 130), ("waits", 0)]


def plain(records):
    """All stuck orders of a batch, and the latest time in it."""
    placed, closed, last = {}, {}, None
    for r in order_events(records).select("orderId", "micros", "placed").collect():
        last = r.micros if last is None else max(last, r.micros)
        seen = placed if r.placed else closed
        seen[r.orderId] = min(seen.get(r.orderId, r.micros), r.micros)
    return {o: t for o, t in placed.items() if closed.get(o, t + 10**15) > t + 45 * 60_000_000}, last


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_stay_within_their_bounds(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stuck, last = plain(spark.read.parquet(f"{root}/topic_messages.parquet"))
    got = stream_stuck_orders(spark, root).select("orderId", F.unix_micros("placed_at").alias("t")).collect()
    assert len({r.orderId for r in got}) == len(got)
    assert {(r.orderId, r.t) for r in got} <= set(stuck.items())
    assert {o for o, t in stuck.items() if t <= last - 7_200_000_000} <= {r.orderId for r in got}
    assert all(r.t <= last - 45 * 60_000_000 for r in got)
