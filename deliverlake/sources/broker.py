"""Broker records as DataFrames: the Kafka source and a file-backed stand-in.

Both yield the same columns, so everything downstream (parsing, landing,
quality checks, live queries) is written once:

``topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_key STRING,
value BINARY, broker_time TIMESTAMP``

The Kafka reader needs ``org.apache.spark:spark-sql-kafka-0-10_2.13`` on the
class path. The stand-in reads captured records (Parquet with the columns
above) from a folder, as a batch or as a stream that picks up new files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


RECORD_SCHEMA = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_key STRING, "
    "value BINARY, broker_time TIMESTAMP"
)
RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_key", "value", "broker_time")


def kafka_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of the Kafka source.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON offset map; it only
    applies to a query's first start, after which the checkpoint decides.
    Offsets lost to retention are skipped instead of failing the query.
    ``extra`` passes further options through, such as ``kafka.security.protocol``
    and ``kafka.sasl.jaas.config`` for an authenticated cluster, or
    ``maxOffsetsPerTrigger`` to bound a micro-batch.
    """
    topics = list(topics)
    if not topics:
        raise ValueError("at least one topic is needed")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    opts.update(dict(extra or {}))
    return opts


def _normalise_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("kafka_key"),
        "value",
        F.col("timestamp").alias("broker_time"),
    )


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming broker records from Kafka."""
    reader = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topics, starting_offsets, extra)
    )
    return _normalise_kafka(reader.load())


def captured_records(spark: SparkSession, path: str) -> DataFrame:
    """Captured broker records as a batch DataFrame."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file (the file source watches folders and globs only)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def captured_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    after_millis: int | None = None,
) -> DataFrame:
    """Captured broker records as a stream that processes every file from the earliest.

    ``path`` is a folder (or glob) of record files; files that appear later
    are picked up by later micro-batches. A path ending in ``.parquet`` is
    taken as one file. ``max_files_per_trigger`` bounds a micro-batch, like
    ``maxOffsetsPerTrigger`` does for Kafka. ``after_millis`` leaves out the
    files written up to that instant (milliseconds since 1970).
    """
    if path.rstrip("/").endswith(".parquet"):
        path = single_file_glob(path)
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.load(path)
    if after_millis is not None:
        records = records.where(F.unix_millis("_metadata.file_modification_time") > after_millis)
    return records.select(*RECORD_COLUMNS)
