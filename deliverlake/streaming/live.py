"""Live queries over the broker streams: event-time windows, de-duplication and joins.

Each builder takes a stream of broker records and returns an unstarted
streaming DataFrame; ``run_bounded`` drives one through a checkpointed file
sink until the available input is processed, which is how the named queries
below run over captured records.

Common rules of the live queries: a record is one (topic, partition, offset);
records with no event time, or an event time more than one hour after the
broker received them (bad device clocks), are discarded first; the event-time
watermark stays 70 minutes behind, for clocks up to an hour ahead and 10 minutes of
lateness, so records up to 10 minutes late always count and later ones may be
dropped once their window has closed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from deliverlake.functions.events import RECORD_COORDINATES, parse_topic, payload_text
from deliverlake.functions.time import minutes_between
from deliverlake.session import run_folder
from deliverlake.sources.broker import captured_stream
from deliverlake.sources.files import modified_millis, path_exists
from deliverlake.streaming.ingest import records_path
from deliverlake.streaming.landing import (
    LandingLayout,
    drop_replays,
    read_landed,
    start_landing,
    supervise,
    with_arrival,
)

CLOCK_SKEW_LIMIT_SECONDS = 3600
#: A record up to an hour ahead of the broker is trusted and may push the latest
#: event time that far; 10 minutes of lateness are counted from the time behind it.
WATERMARK_DELAY = "70 minutes"
PLACED = "order_placed_events"
DELIVERED = "order_delivery_events"
PINGS = "partner_location_events"


def trusted(parsed: DataFrame) -> DataFrame:
    """Drop records with no event time or one more than an hour ahead of the broker."""
    ts = F.col("timestamp")
    ahead = F.unix_micros(ts) - F.unix_micros(F.col("broker_time")) > F.lit(CLOCK_SKEW_LIMIT_SECONDS * 1_000_000)
    return parsed.where(ts.isNotNull() & ~ahead)


def topic_events(records: DataFrame, topic: str, streaming: bool = True) -> DataFrame:
    """Trusted parsed events of one topic with record coordinates and broker time.

    On a stream, the event-time watermark is declared and copies of
    a record are dropped within it; on a batch, copies are dropped exactly.
    """
    keep = (*RECORD_COORDINATES, "broker_time")
    parsed = trusted(parse_topic(records.where(F.col("topic") == F.lit(topic)), topic, keep=keep))
    if streaming:
        return parsed.withWatermark("timestamp", WATERMARK_DELAY).dropDuplicatesWithinWatermark(list(RECORD_COORDINATES))
    return parsed.dropDuplicates(list(RECORD_COORDINATES))


def run_bounded(frame: DataFrame, folder: str, output_mode: str = "append") -> StreamingQuery:
    """Process every available record of ``frame`` into Parquet at ``folder``/table, then stop."""
    q = (
        frame.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{folder}/table")
    )
    supervise(frame.sparkSession, {"live": q})
    return q


def final_watermark(q: StreamingQuery) -> datetime | None:
    """The event-time watermark after the last micro-batch, if any was set."""
    progress = q.recentProgress
    for p in reversed(progress):
        wm = (p.get("eventTime") or {}).get("watermark")
        if wm:
            value = datetime.fromisoformat(wm.replace("Z", "+00:00"))
            return None if value.timestamp() <= 0 else value
    return None


# --- windowed counts ----------------------------------------------------------

def orders_window_frame(events: DataFrame) -> DataFrame:
    """Orders and amount per restaurant in 15-minute windows aligned to 00:00 UTC."""
    w = F.window("timestamp", "15 minutes")
    agg = events.groupBy(w.alias("w"), "restaurantId").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalAmount").alias("amount")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "restaurantId", "orders", "amount"
    )


def active_couriers_frame(events: DataFrame) -> DataFrame:
    """Approximate distinct couriers in 5-minute windows starting every minute."""
    w = F.window("timestamp", "5 minutes", "1 minute")
    agg = events.where(F.col("partnerId").isNotNull()).groupBy(w.alias("w")).agg(
        F.approx_count_distinct("partnerId", 0.02).alias("couriers")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "couriers")


def _windowed(spark: SparkSession, root: str, topic: str, build, purpose: str, out: str | None) -> DataFrame:
    """Run a windowed aggregate in append mode; windows still open at the end come from the same records.

    Append mode emits a window once the watermark passes its end. When a
    bounded run ends, the last windows are still open; they are completed
    from the same trusted records (a batch aggregate restricted to windows
    ending after the final watermark), so every window is reported once.
    """
    folder = out or run_folder(spark, purpose)
    stream = build(topic_events(captured_stream(spark, records_path(root)), topic))
    q = run_bounded(stream, folder)
    emitted = spark.read.schema(stream.schema).parquet(f"{folder}/table")
    batch = build(topic_events(spark.read.parquet(records_path(root)), topic, streaming=False))
    wm = final_watermark(q)
    still_open = batch if wm is None else batch.where(F.col("window_end") > F.lit(wm))
    return emitted.unionByName(still_open)


def stream_orders_per_restaurant_15min(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders and order value per restaurant in 15-minute event-time windows, 10 minutes of lateness allowed."""
    return _windowed(spark, root, PLACED, orders_window_frame, "orders-15min", out)


def stream_active_couriers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approximate distinct active couriers in sliding five-minute windows of location pings."""
    return _windowed(spark, root, PINGS, active_couriers_frame, "active-couriers", out)


# --- first arrival per order ------------------------------------------------------

DEDUP_OUTPUT = "orderId string, timestamp timestamp, customerId string, restaurantId string, totalAmount double"
DEDUP_STATE = "seen boolean"
DEDUP_HOLD_MS = 10 * 60 * 1000


def _make_first_arrival():
    """The per-order state function, built in a closure so that it ships to Python workers by value."""

    def first_arrival(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Emit an order's first record in arrival order once; remember the id until the watermark is 10 minutes past it."""
        if state.hasTimedOut:
            state.remove()
            return
        order = ["broker_time", "kafka_partition", "kafka_offset"]
        first = None
        # Arrow hands the group over in bounded batches; only the earliest row is kept.
        for chunk in batches:
            if state.exists or chunk.empty:
                continue
            best = chunk.sort_values(order, kind="mergesort").head(1)
            if first is None or tuple(best[order].iloc[0]) < tuple(first[order].iloc[0]):
                first = best
        if first is None:
            return
        yield first[["orderId", "timestamp", "customerId", "restaurantId", "totalAmount"]]
        event_ms = int(pd.Timestamp(first["timestamp"].iloc[0]).timestamp() * 1000)
        state.update((True,))
        state.setTimeoutTimestamp(max(event_ms, state.getCurrentWatermarkMs()) + DEDUP_HOLD_MS)

    return first_arrival


def dedup_orders_frame(records: DataFrame) -> DataFrame:
    """Each order id once: its first record by broker time, partition and offset."""
    events = trusted(
        parse_topic(records.where(F.col("topic") == F.lit(PLACED)), PLACED, keep=(*RECORD_COORDINATES, "broker_time"))
    ).where(F.col("orderId").isNotNull())
    events = events.withWatermark("timestamp", WATERMARK_DELAY).select(
        "orderId", "timestamp", "customerId", "restaurantId", "totalAmount", "broker_time", "kafka_partition", "kafka_offset"
    )
    return events.groupBy("orderId").applyInPandasWithState(
        _make_first_arrival(), DEDUP_OUTPUT, DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def stream_dedup_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The live order stream with repeated order events dropped, each order id passing once."""
    folder = out or run_folder(spark, "dedup-orders")
    frame = dedup_orders_frame(captured_stream(spark, records_path(root)))
    run_bounded(frame, folder)
    return spark.read.schema(DEDUP_OUTPUT).parquet(f"{folder}/table")


# --- placed x delivered ---------------------------------------------------------

JOIN_WINDOW = "3 hours"


def placed_delivered_frame(records: DataFrame) -> DataFrame:
    """Delivered orders joined to their placement within 3 hours, with door-to-door minutes.

    Both sides carry the event-time watermark and the join condition bounds the
    delivery time to [placed, placed + 3 hours], so Spark can drop join
    state once the watermark has passed that range.
    """
    placed = topic_events(records, PLACED).where(F.col("orderId").isNotNull()).select(
        F.col("orderId").alias("p_order"), F.col("timestamp").alias("placed_at")
    )
    delivered = topic_events(records, DELIVERED).where(F.col("orderId").isNotNull()).select(
        F.col("orderId").alias("d_order"), F.col("timestamp").alias("d_time"), F.col("actualDeliveryTime").alias("delivered_at")
    )
    cond = (
        (F.col("p_order") == F.col("d_order"))
        & (F.col("d_time") >= F.col("placed_at"))
        & (F.col("d_time") <= F.col("placed_at") + F.expr(f"INTERVAL {JOIN_WINDOW}"))
    )
    joined = placed.join(delivered, cond, "inner")
    return joined.select(
        F.col("p_order").alias("orderId"), "placed_at", "delivered_at", minutes_between("delivered_at", "placed_at").alias("minutes")
    )


def stream_placed_delivered_join(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each delivered order with its door-to-door minutes, from the live order and delivery streams."""
    folder = out or run_folder(spark, "placed-delivered")
    frame = placed_delivered_frame(captured_stream(spark, records_path(root)))
    run_bounded(frame, folder)
    return spark.read.schema(frame.schema).parquet(f"{folder}/table")


# --- raw payloads and late rows ---------------------------------------------------

def payload_frame(records: DataFrame) -> DataFrame:
    """Each record once, with its message body as text, before any parsing."""
    uniq = drop_replays(with_arrival(records))
    return uniq.select(*RECORD_COORDINATES, "broker_time", payload_text("value").alias("payload"))


def topic_payload_text(
    spark: SparkSession, root: str, out: str | None = None, starting_position: str = "earliest"
) -> DataFrame:
    """Raw broker records with the message body exposed as text and its position.

    ``starting_position`` says where the first run into ``out`` begins:
    ``earliest`` takes every captured record, ``latest`` only those captured
    after that run began. Later runs go on from where the last one ended.
    """
    if starting_position not in ("earliest", "latest"):
        raise ValueError(f"starting_position must be earliest or latest, not {starting_position!r}")
    folder = out or run_folder(spark, "payload-text")
    since = None
    if starting_position == "latest":
        # Spark writes this file once, when a query starts for the first time.
        begun = f"{folder}/checkpoint/metadata"
        since = modified_millis(spark, begun) if path_exists(spark, begun) else time.time_ns() // 1_000_000
    frame = payload_frame(captured_stream(spark, records_path(root), after_millis=since))
    run_bounded(frame, folder)
    return spark.read.schema(frame.schema).parquet(f"{folder}/table")


def late_rows_by_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows landed per calendar hour of the order topic, and how many of them arrived late.

    The landing keeps late rows in their own hour; lateness (broker time more
    than 10 minutes after the event time) is read from the same records.
    """
    folder = out or run_folder(spark, "late-rows")
    layout = LandingLayout(f"{folder}/events", f"{folder}/checkpoints")
    q = start_landing(captured_stream(spark, records_path(root)), PLACED, layout.table(PLACED), layout.checkpoint(PLACED), available_now=True)
    supervise(spark, {PLACED: q})
    hours = ["year", "month", "day", "hour"]
    landed = read_landed(spark, layout.table(PLACED), PLACED).groupBy(*hours).agg(F.count(F.lit(1)).alias("rows"))
    recs = spark.read.parquet(records_path(root)).where(F.col("topic") == PLACED)
    parsed = parse_topic(recs, PLACED, keep=(*RECORD_COORDINATES, "broker_time"))
    # Copies of a record are identical: drop them on the narrow parsed rows.
    parsed = parsed.select(*RECORD_COORDINATES, "broker_time", "timestamp", *hours).dropDuplicates(list(RECORD_COORDINATES))
    late = F.unix_micros("broker_time") - F.unix_micros("timestamp") > F.lit(10 * 60 * 1_000_000)
    lateness = parsed.groupBy(*hours).agg(F.count(F.when(late, 1)).alias("late_rows"))
    cond = [landed[h].eqNullSafe(lateness[h]) for h in hours]
    joined = landed.join(lateness, cond, "left")
    return joined.select(*[landed[h] for h in hours], "rows", F.coalesce("late_rows", F.lit(0)).alias("late_rows"))

