"""The ingestion job: land every broker topic in its own time-partitioned table.

Run continuously (``python -m deliverlake.streaming.ingest``) it subscribes
to the 17 topics on Kafka, one streaming query per topic, and appends every
minute. The job is configured through settings (environment variables):

* ``KAFKA_ADDRESS`` (default ``localhost``) and ``KAFKA_PORT`` (``9092``),
* ``OUTPUT_PATH``: root folder of the landed tables,
* ``CHECKPOINT_PATH``: root folder of the per-topic checkpoints,
* ``S3_BUCKET``: bucket whose ``events`` and ``checkpoints`` folders serve where
  the two settings above are missing,
* ``STARTING_OFFSETS`` (``latest``) and ``TRIGGER`` (``1 minute``).

If any topic's query fails, the others are stopped and the error is raised.
The same functions land captured broker records from files in bounded runs
(``available_now``), which is how the per-topic queries below run.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.session import analytics_defaults, run_folder
from deliverlake.sources.broker import captured_stream, kafka_stream
from deliverlake.streaming.landing import (
    DEFAULT_TRIGGER,
    LandingLayout,
    read_landed,
    start_landing,
    start_topics,
    supervise,
)
from deliverlake.topics import TOPICS

RECORDS = "topic_messages"


@dataclass(frozen=True)
class IngestSettings:
    kafka_address: str = "localhost"
    kafka_port: str = "9092"
    output_path: str = ""
    checkpoint_path: str = ""
    starting_offsets: str = "latest"
    trigger: str = DEFAULT_TRIGGER
    topics: tuple[str, ...] = TOPICS
    kafka_extra: Mapping[str, str] = field(default_factory=dict)

    @property
    def bootstrap_servers(self) -> str:
        return f"{self.kafka_address}:{self.kafka_port}"

    @classmethod
    def from_env(cls, env: Mapping[str, str] | None = None) -> "IngestSettings":
        env = os.environ if env is None else env
        bucket = env.get("S3_BUCKET", "")
        output = env.get("OUTPUT_PATH") or (bucket and f"s3a://{bucket}/events")
        checkpoints = env.get("CHECKPOINT_PATH") or (bucket and f"s3a://{bucket}/checkpoints")
        if not output or not checkpoints:
            raise ValueError("OUTPUT_PATH and CHECKPOINT_PATH must name shared folders, or S3_BUCKET a bucket")
        extra = {k[len("KAFKA_OPTION_"):].lower().replace("_", "."): v for k, v in env.items() if k.startswith("KAFKA_OPTION_")}
        return cls(
            kafka_address=env.get("KAFKA_ADDRESS", "localhost"),
            kafka_port=env.get("KAFKA_PORT", "9092"),
            output_path=output,
            checkpoint_path=checkpoints,
            starting_offsets=env.get("STARTING_OFFSETS", "latest"),
            trigger=env.get("TRIGGER", DEFAULT_TRIGGER),
            kafka_extra=extra,
        )

    @property
    def layout(self) -> LandingLayout:
        return LandingLayout(self.output_path, self.checkpoint_path)


def run_kafka_ingestion(spark: SparkSession, settings: IngestSettings) -> None:
    """Land every topic from Kafka until a query fails (then raise) or the job is stopped."""

    def records_for(topic: str) -> DataFrame:
        return kafka_stream(spark, settings.bootstrap_servers, [topic], settings.starting_offsets, settings.kafka_extra)

    # Kafka hands each offset to a query once: no replay de-duplication, no state.
    queries = start_topics(records_for, settings.layout, settings.topics, trigger=settings.trigger, replay_horizon=None)
    supervise(spark, queries)


def land_captured(
    spark: SparkSession,
    records_path: str,
    layout: LandingLayout,
    topics: Iterable[str] = TOPICS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bounded run: land every captured record not yet landed, for each topic, then stop."""
    queries = start_topics(
        lambda t: captured_stream(spark, records_path, max_files_per_trigger),
        layout,
        topics,
        available_now=True,
    )
    supervise(spark, queries)


def landed_summary(spark: SparkSession, layout: LandingLayout, topics: Iterable[str] = TOPICS) -> DataFrame:
    """Rows landed per topic and how many have no event time; topics with no rows are absent."""
    parts = []
    for t in topics:
        df = read_landed(spark, layout.table(t), t)
        parts.append(
            df.agg(
                F.lit(t).alias("topic"),
                F.count(F.lit(1)).alias("landed_rows"),
                F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_time_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("landed_rows") > 0)


def records_path(root: str) -> str:
    return f"{root.rstrip('/')}/{RECORDS}.parquet"


def ingest_all_topics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land all 17 topics from the captured records below ``root`` and report rows per topic."""
    folder = out or run_folder(spark, "ingest-all")
    layout = LandingLayout(f"{folder}/events", f"{folder}/checkpoints")
    land_captured(spark, records_path(root), layout)
    return landed_summary(spark, layout)


def ingest_topic(spark: SparkSession, root: str, topic: str, out: str | None = None) -> DataFrame:
    """Land one topic from the captured records below ``root`` and return its landed table."""
    folder = out or run_folder(spark, f"ingest-{topic}")
    layout = LandingLayout(f"{folder}/events", f"{folder}/checkpoints")
    q = start_landing(
        captured_stream(spark, records_path(root)), topic, layout.table(topic), layout.checkpoint(topic), available_now=True
    )
    supervise(spark, {topic: q})
    return read_landed(spark, layout.table(topic), topic)


def ingest_user_created_events(spark: SparkSession, root: str) -> DataFrame:
    """Land new and re-announced customers (location, diet, order frequency)."""
    return ingest_topic(spark, root, "user_created_events")


def ingest_restaurant_created_events(spark: SparkSession, root: str) -> DataFrame:
    """Land restaurant announcements (location, ratings, preparation times, capacity)."""
    return ingest_topic(spark, root, "restaurant_created_events")


def ingest_delivery_partner_created_events(spark: SparkSession, root: str) -> DataFrame:
    """Land courier announcements (rating, speed, experience)."""
    return ingest_topic(spark, root, "delivery_partner_created_events")


def ingest_menu_item_created_events(spark: SparkSession, root: str) -> DataFrame:
    """Land menu item announcements (price, category, preparation)."""
    return ingest_topic(spark, root, "menu_item_created_events")


def ingest_order_placed_events(spark: SparkSession, root: str) -> DataFrame:
    """Land placed orders (items, amount, payment, delivery address)."""
    return ingest_topic(spark, root, "order_placed_events")


def ingest_order_preparation_events(spark: SparkSession, root: str) -> DataFrame:
    """Land kitchen starts of orders."""
    return ingest_topic(spark, root, "order_preparation_events")


def ingest_order_ready_events(spark: SparkSession, root: str) -> DataFrame:
    """Land orders becoming ready for pickup."""
    return ingest_topic(spark, root, "order_ready_events")


def ingest_delivery_partner_assignment_events(spark: SparkSession, root: str) -> DataFrame:
    """Land courier assignments with their pickup estimate."""
    return ingest_topic(spark, root, "delivery_partner_assignment_events")


def ingest_order_pickup_events(spark: SparkSession, root: str) -> DataFrame:
    """Land order pickups with their delivery estimate."""
    return ingest_topic(spark, root, "order_pickup_events")


def ingest_partner_location_events(spark: SparkSession, root: str) -> DataFrame:
    """Land courier location pings (position, status, speed)."""
    return ingest_topic(spark, root, "partner_location_events")


def ingest_order_in_transit_events(spark: SparkSession, root: str) -> DataFrame:
    """Land positions of orders on their way."""
    return ingest_topic(spark, root, "order_in_transit_events")


def ingest_delivery_status_check_events(spark: SparkSession, root: str) -> DataFrame:
    """Land delivery status polls and their next poll time."""
    return ingest_topic(spark, root, "delivery_status_check_events")


def ingest_order_delivery_events(spark: SparkSession, root: str) -> DataFrame:
    """Land deliveries with estimated and actual delivery time."""
    return ingest_topic(spark, root, "order_delivery_events")


def ingest_order_cancellation_events(spark: SparkSession, root: str) -> DataFrame:
    """Land order cancellations."""
    return ingest_topic(spark, root, "order_cancellation_events")


def ingest_user_behaviour_events(spark: SparkSession, root: str) -> DataFrame:
    """Land customer behaviour updates (order frequency, last order time)."""
    return ingest_topic(spark, root, "user_behaviour_events")


def ingest_restaurant_status_events(spark: SparkSession, root: str) -> DataFrame:
    """Land restaurant status updates (current capacity and preparation time)."""
    return ingest_topic(spark, root, "restaurant_status_events")


def ingest_review_events(spark: SparkSession, root: str) -> DataFrame:
    """Land reviews (food, delivery and overall ratings and a comment)."""
    return ingest_topic(spark, root, "review_events")


def main() -> None:
    spark = SparkSession.builder.appName("deliverlake-ingest").getOrCreate()
    analytics_defaults(spark)
    run_kafka_ingestion(spark, IngestSettings.from_env())


if __name__ == "__main__":
    main()
