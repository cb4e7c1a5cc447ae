"""Live alerts for what did not happen: orders that nobody picks up or cancels.

Each order id has a small state with a timer in event time. The timer runs out
``PATIENCE`` after the order's placement; if no pickup or cancellation of it has a
time up to then, the order is reported, once. The watermark stays far enough
behind for every admitted record to arrive before the timers that depend on it.

A settled or reported order is remembered for ``HOLD`` more, so that a re-sent event
neither opens it again nor reports it twice; then its state goes. The state lives in
the query's checkpoint, so a restart goes on where the last run ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from deliverlake.functions.events import parse_strictly, payload_text
from deliverlake.session import run_folder
from deliverlake.sources.broker import captured_stream
from deliverlake.streaming.ingest import records_path
from deliverlake.streaming.live import PLACED, WATERMARK_DELAY, run_bounded, trusted

CLOSING = ("order_pickup_events", "order_cancellation_events")
LATENESS_SECONDS = 600
PATIENCE_SECONDS = 45 * 60
HOLD_SECONDS = 24 * 3600

STUCK = "orderId string, placed_at timestamp, restaurantId string"
#: Microseconds of the first placement and of the first closing event; whether nothing is left to decide.
_STATE = "placed long, restaurantId string, closed long, decided boolean"


def order_events(records: DataFrame) -> DataFrame:
    """``orderId, micros, placed, restaurantId, timestamp`` of placements, pickups and cancellations that count.

    Left out are records without an order or a time, with a time over an hour
    ahead of the broker's, or stored over ten minutes after it.
    """
    fields = StructType().add("orderId", "string").add("timestamp", "timestamp").add("restaurantId", "string")
    wanted = records.where(F.col("topic").isin(PLACED, *CLOSING))
    events = wanted.select("topic", "broker_time", parse_strictly(payload_text("value"), fields).alias("e")).select("topic", "broker_time", "e.*")
    micros = F.unix_micros("timestamp")
    late = F.unix_micros("broker_time") - micros > LATENESS_SECONDS * 1_000_000
    counted = trusted(events).where(F.col("orderId").isNotNull() & ~late)
    return counted.select("orderId", micros.alias("micros"), (F.col("topic") == PLACED).alias("placed"), "restaurantId", "timestamp")


def _make_watch(patience_us: int, hold_us: int):
    """The per-order state function, built in a closure so that it ships to Python workers by value."""

    def watch(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        placed, restaurant, closed, decided = state.get if state.exists else (None, None, None, False)
        if state.hasTimedOut:
            if decided or placed is None:
                state.remove()
                return
            decided = True
            if closed is None or closed > placed + patience_us:
                at = pd.to_datetime([placed], unit="us", utc=True)
                yield pd.DataFrame({"orderId": [key[0]], "placed_at": at, "restaurantId": [restaurant]})
        for rows in batches:
            opening, closing = rows[rows["placed"]], rows[~rows["placed"]]
            if len(closing):
                first = int(closing["micros"].min())
                closed = first if closed is None else min(closed, first)
            if len(opening):
                first = opening.loc[opening["micros"].idxmin()]
                if placed is None or first["micros"] < placed:
                    placed, restaurant = int(first["micros"]), first["restaurantId"]
        if placed is not None and closed is not None and closed <= placed + patience_us:
            decided = True
        state.update((placed, restaurant, closed, decided))
        latest = max(t for t in (placed, closed) if t is not None)
        due = placed + patience_us if placed is not None and not decided else latest + hold_us
        state.setTimeoutTimestamp(max(due // 1000, state.getCurrentWatermarkMs() + 1))

    return watch


def stuck_orders_frame(records: DataFrame, patience_seconds: int = PATIENCE_SECONDS) -> DataFrame:
    """Orders neither picked up nor cancelled within ``patience_seconds``, each once."""
    events = order_events(records).withWatermark("timestamp", WATERMARK_DELAY)
    watch = _make_watch(patience_seconds * 1_000_000, HOLD_SECONDS * 1_000_000)
    return events.groupBy("orderId").applyInPandasWithState(watch, STUCK, _STATE, "append", GroupStateTimeout.EventTimeTimeout)


def stream_stuck_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """An alert for each order that is neither picked up nor cancelled within 45 minutes of its placement."""
    folder = out or run_folder(spark, "stuck-orders")
    run_bounded(stuck_orders_frame(captured_stream(spark, records_path(root))), folder)
    return spark.read.schema(STUCK).parquet(f"{folder}/table")
