"""Landing broker topics as time-partitioned tables with Structured Streaming.

Per topic, one streaming query: broker records -> drop replayed copies ->
parse against the topic's schema -> calendar columns -> 10-minute watermark
on the event time -> append to ``<output>/<topic>`` partitioned by
``year/month/day/hour``, with its own checkpoint at ``<checkpoints>/<topic>``.

* The file sink and the checkpoint make the landing exactly-once: a restart
  continues from the last committed micro-batch and adds no duplicates.
* The watermark on ``timestamp`` has no stateful operator after it, so late
  events are never dropped; they land in their own hour's folder.
* Copies of one record (equal topic, partition and offset, as at-least-once
  capture produces) are dropped with ``dropDuplicatesWithinWatermark`` keyed
  by the record's coordinates. Its state spans ``replay_horizon`` after a
  record was read, the broker's retention (7 days): a record cannot be
  re-delivered after it has left the broker, and captured files may arrive in
  any order without a record being taken for late. Kafka hands each
  offset to a query once, so Kafka landings switch this step (and its
  state) off with ``replay_horizon=None``.
* Rows with a null ``timestamp`` are kept, under the null partition folders.
* Rows meet by hour before they are written. Otherwise every task of the
  de-duplication would write a file of its own into every hour's folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructType

from deliverlake.functions.events import RECORD_COORDINATES, landed_projection, parse_topic
from deliverlake.streaming.compaction import compact_tables, read_landed_files
from deliverlake.topics import CALENDAR_COLUMNS, TOPICS, topic_schema

DEFAULT_TRIGGER = "1 minute"
LATENESS = "10 minutes"
REPLAY_HORIZON = "7 days"
FORMATS = ("parquet", "orc", "csv", "json")
#: Tasks that write the rows of one hour, so that a busy hour does not load a single one.
WRITERS_PER_HOUR = 4
#: Parts of a topic's remembered coordinates on a small cluster.
MIN_STATE_PARTS = 16

# CSV that reads back as written: header, RFC 4180 quoting, nulls as \N so
# they differ from empty text (text that looks like it gets one more backslash), white space kept (the writer trims by
# default), instants to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def landed_schema(topic: str) -> StructType:
    """Schema of a landed table: the topic's fields, then the INT calendar columns."""
    schema = topic_schema(topic)
    for c in CALENDAR_COLUMNS:
        schema = schema.add(c, IntegerType())
    return schema


ARRIVAL = "arrived_at"


def with_arrival(records: DataFrame) -> DataFrame:
    """``records`` with the instant their micro-batch began, as the first column."""
    return records.select(F.current_timestamp().alias(ARRIVAL), "*")


def drop_replays(arrived: DataFrame, replay_horizon: str = REPLAY_HORIZON) -> DataFrame:
    """Streaming: one row per record coordinate within ``replay_horizon`` of its arrival.

    Coordinates are forgotten by the time they were read, not by the record's
    own times: a record that arrives now is never late, however old it is, so a
    backfill of old captures lands in full. Of several watermarked columns
    Spark takes the first, hence the place of the arrival column.
    """
    return arrived.withWatermark(ARRIVAL, replay_horizon).dropDuplicatesWithinWatermark(list(RECORD_COORDINATES))


def parsed_stream(
    records: DataFrame,
    topic: str,
    lateness: str = LATENESS,
    replay_horizon: str | None = REPLAY_HORIZON,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One topic's parsed rows, replays dropped, with the event-time watermark declared.

    Spark forbids declaring a watermark after a stateful operator, so the
    event-time watermark on ``timestamp`` comes first and the arrival-time one
    used by the replay de-duplication second; the global watermark is the
    smaller of the two. ``replay_horizon=None`` skips the de-duplication.
    ``keep`` carries record columns along.
    """
    carried = tuple(dict.fromkeys((ARRIVAL, *RECORD_COORDINATES, "broker_time", *keep)))
    parsed = parse_topic(with_arrival(records).where(F.col("topic") == F.lit(topic)), topic, keep=carried)
    parsed = parsed.withWatermark("timestamp", lateness)
    return parsed if replay_horizon is None else drop_replays(parsed, replay_horizon)


def landing_frame(
    records: DataFrame,
    topic: str,
    lateness: str = LATENESS,
    replay_horizon: str | None = REPLAY_HORIZON,
) -> DataFrame:
    """The streaming frame of one topic's landed rows (not started).

    No stateful operator depends on the event-time watermark, so late rows
    are never dropped. Without the de-duplication rows stay in the source's
    partitions, which are few.
    """
    parsed = parsed_stream(records, topic, lateness, replay_horizon)
    if replay_horizon is not None:
        parsed = parsed.repartition(*CALENDAR_COLUMNS, F.pmod(F.col("kafka_offset"), F.lit(WRITERS_PER_HOUR)))
    return landed_projection(parsed, topic)


def text_safe(df: DataFrame) -> DataFrame:
    """Rows as CSV can hold them: structs as JSON text, and no text that reads as a null.

    A null struct stays null; a null member is written as ``null`` inside. Text
    made of backslashes and a closing N gets one more backslash, which
    ``restore_text`` takes off again.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            cols.append(F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.regexp_replace(F.col(f"`{f.name}`"), r"\A(\\+N)\z", r"\\$1").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def restore_text(df: DataFrame) -> DataFrame:
    """Rows read from CSV with their text as it was before ``text_safe``."""
    return df.select(*[
        F.regexp_replace(F.col(f"`{f.name}`"), r"\A\\(\\+N)\z", "$1").alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def start_landing(
    records: DataFrame,
    topic: str,
    table_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    file_format: str = "parquet",
    partition_by: Sequence[str] = CALENDAR_COLUMNS,
    query_name: str | None = None,
    replay_horizon: str | None = REPLAY_HORIZON,
) -> StreamingQuery:
    """Start the landing query of one topic and return it.

    ``available_now`` lands every record available at start and stops, as a
    scheduled batch job does; otherwise micro-batches run every ``trigger``.
    The sink is append-only: file sinks accept no other output mode.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unsupported format {file_format!r}; use one of {FORMATS}")
    frame = landing_frame(records, topic, replay_horizon=replay_horizon)
    if file_format == "csv":
        frame = text_safe(frame)
    writer = (
        frame.writeStream.format(file_format)
        .partitionBy(*partition_by)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    if query_name:
        writer = writer.queryName(query_name)
    with landing_settings(records.sparkSession):
        return writer.start(table_path)


class landing_settings:
    """The session's settings while a landing query starts; it keeps them, and the session gets its own back.

    * Spark refuses a second watermark once queries may chain stateful
      operators. A landing query has exactly one (the replay de-duplication),
      so chaining is switched off.
    * Every part of the remembered coordinates is committed with each
      micro-batch, for each topic. There are two for each core, at least
      ``MIN_STATE_PARTS``, and never more than the session's shuffle partitions.
      The checkpoint fixes their number.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.settings = {
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            "spark.sql.shuffle.partitions": str(min(parts, max(MIN_STATE_PARTS, 2 * spark.sparkContext.defaultParallelism))),
        }

    def __enter__(self):
        self.before = {k: self.spark.conf.get(k, None) for k in self.settings}
        for k, v in self.settings.items():
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.before.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
        return False


def start_console_preview(
    records: DataFrame,
    topic: str,
    rows: int = 20,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Print each micro-batch of a topic's parsed rows on the driver's console.

    A debugging aid, started on request only: it is a second reader of the
    topic, so running it beside every landing query would read each topic twice.
    """
    frame = landing_frame(records, topic, replay_horizon=None)
    writer = frame.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false").outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_landed(spark: SparkSession, table_path: str, topic: str) -> DataFrame:
    """Read back a landed table (only committed files are visible), with its declared schema."""
    return read_landed_files(spark, table_path, landed_schema(topic))


@dataclass(frozen=True)
class LandingLayout:
    """Where each topic's table and checkpoint live."""

    output_root: str
    checkpoint_root: str

    def table(self, topic: str) -> str:
        return f"{self.output_root.rstrip('/')}/{topic}"

    def checkpoint(self, topic: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{topic}"


def compact_topics(spark: SparkSession, layout: LandingLayout, topics: Iterable[str] = TOPICS) -> dict[str, int]:
    """Merge the small files of each topic's table; the number of hours compacted by topic."""
    tables = {layout.table(t): landed_schema(t) for t in topics}
    return dict(zip(topics, compact_tables(spark, tables).values()))


def start_topics(
    records_for: Callable[[str], DataFrame],
    layout: LandingLayout,
    topics: Iterable[str] = TOPICS,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    file_format: str = "parquet",
    replay_horizon: str | None = REPLAY_HORIZON,
) -> dict[str, StreamingQuery]:
    """Start one landing query per topic; ``records_for(topic)`` gives its record stream.

    If a query cannot be started, those already running are stopped and the
    error is raised.
    """
    started: dict[str, StreamingQuery] = {}
    try:
        for t in topics:
            started[t] = start_landing(
                records_for(t),
                t,
                layout.table(t),
                layout.checkpoint(t),
                trigger=trigger,
                available_now=available_now,
                file_format=file_format,
                query_name=f"land_{t}",
                replay_horizon=replay_horizon,
            )
    except Exception:
        stop_all(started.values())
        raise
    return started


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        try:
            if q.isActive:
                q.stop()
        except Exception:
            pass


def supervise(spark: SparkSession, queries: dict[str, StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query has ended; if one fails, stop the others and raise its error.

    Continuous jobs never end on their own, so this returns only on failure
    or once bounded (``availableNow``) runs have all finished.
    """
    import time

    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = dict(queries)
    while pending:
        for name, q in list(pending.items()):
            if not q.isActive:
                err = q.exception()
                if err is not None:
                    stop_all(pending.values())
                    raise RuntimeError(f"landing of {name} failed: {err}") from None
                del pending[name]
        if not pending:
            break
        if deadline is not None and time.monotonic() > deadline:
            stop_all(pending.values())
            raise TimeoutError(f"landing did not finish: {sorted(pending)}")
        try:
            spark.streams.awaitAnyTermination(1)
        except Exception:
            pass
        spark.streams.resetTerminated()
