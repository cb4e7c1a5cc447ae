"""Queries over raw broker records: data quality, order lifecycle and live status.

Records are read once; copies of one (topic, partition, offset) count once.
Where several topics are needed, each record is parsed once against the
union of the fields those topics declare (the topics agree on the types of
shared names, up to float width, which does not change what parses), and the
fields of the record's own topic are picked by ``topic`` afterwards. The
result equals parsing each topic with its own schema, at one JSON parse per
record instead of one scan per topic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructField, StructType

from deliverlake.functions.events import RECORD_COORDINATES, parse_strictly, payload_text
from deliverlake.functions.time import minutes_between
from deliverlake.operators.merge import publish, read_current, write_snapshot
from deliverlake.operators.versions import latest_by_key
from deliverlake.session import run_folder
from deliverlake.sources.broker import captured_records
from deliverlake.topics import REQUIRED_FIELDS, TOPICS, topic_schema

RECORDS = "topic_messages"
#: Neighbouring offsets that are checked for gaps in one go.
OFFSET_BLOCK = 1_000_000


def records_path(root: str) -> str:
    return f"{root.rstrip('/')}/{RECORDS}.parquet"


def load_records(spark: SparkSession, root: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Broker records of ``topics`` (all topics when None), copies included.

    Copies of a record are identical, so queries whose aggregates are minima
    and maxima read them as they are; queries that count records drop copies
    by coordinates after parsing, when only a few narrow columns remain, so
    message bodies never travel through a shuffle.
    """
    recs = captured_records(spark, records_path(root))
    if topics is not None:
        recs = recs.where(F.col("topic").isin(list(topics)))
    return recs


def one_per_record(df: DataFrame) -> DataFrame:
    """Rows carrying record coordinates, one per record (copies are identical)."""
    return df.dropDuplicates(list(RECORD_COORDINATES))


def _widest(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    if {type(a), type(b)} <= {FloatType, DoubleType}:
        return DoubleType()
    if isinstance(a, StructType) and isinstance(b, StructType):
        names = [f.name for f in a.fields]
        if names == [f.name for f in b.fields]:
            return StructType([StructField(n, _widest(x.dataType, y.dataType)) for n, x, y in zip(names, a.fields, b.fields)])
    raise TypeError(f"topics disagree on a field type: {a} vs {b}")


def union_schema(topics: Iterable[str], only: Iterable[str] | None = None) -> StructType:
    """All fields of ``topics`` (or just ``only``), shared names widened to one type."""
    wanted = set(only) if only is not None else None
    fields: dict[str, DataType] = {}
    for t in topics:
        for f in topic_schema(t).fields:
            if wanted is not None and f.name not in wanted:
                continue
            fields[f.name] = _widest(fields[f.name], f.dataType) if f.name in fields else f.dataType
    return StructType([StructField(n, d) for n, d in fields.items()])


def parse_union(records: DataFrame, topics: Iterable[str], only: Iterable[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with ``e``: the struct of the union schema parsed from the payload."""
    topics = list(topics)
    schema = union_schema(topics, only)
    return records.select(*keep, "topic", parse_strictly(payload_text("value"), schema).alias("e"))


def _by_topic(mapping: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for t, c in mapping.items():
        expr = F.when(F.col("topic") == t, c) if expr is None else expr.when(F.col("topic") == t, c)
    return expr.otherwise(default) if default is not None else expr


# --- data quality -----------------------------------------------------------

def _all_null(topic: str, text: Column) -> Column:
    """True when the text parses to a row of nulls under the topic's schema.

    Serialising the parsed struct drops null fields, so an all-null row
    serialises to ``{}``; a null or empty text parses to no struct at all.
    The check costs one parse per record.
    """
    serialised = F.to_json(parse_strictly(text, topic_schema(topic)))
    return F.coalesce(serialised == F.lit("{}"), F.lit(True))


def quarantine_frame(records: DataFrame) -> DataFrame:
    """Records of the known topics that parse to a row of nulls, with the reason."""
    known = records.where(F.col("topic").isin(list(TOPICS)))
    parsed = known.select("topic", "kafka_partition", "kafka_offset", "value", payload_text("value").alias("payload"))
    # Only the branch of the record's own topic is evaluated.
    bad = parsed.where(_by_topic({t: _all_null(t, F.col("payload")) for t in TOPICS}))
    text = F.col("payload")
    is_object = parse_strictly(text, StructType().add("any", StringType())).isNotNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(text.rlike(r"^\s*$"), F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
        .otherwise(F.lit("no_values"))
    )
    return one_per_record(bad.select("topic", "kafka_partition", "kafka_offset", reason.alias("reason"), "payload"))


def quarantine_bad_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Broker records that would land as all-null rows, set aside with a reason."""
    q = quarantine_frame(load_records(spark, root, TOPICS))
    return write_snapshot(q, out or run_folder(spark, "quarantine"))


def required_field_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per topic with a declared non-null field: records, and records where the field is null.

    The violating records are written to a side table for follow-up.
    """
    topics = list(REQUIRED_FIELDS)
    parsed = parse_union(load_records(spark, root, topics), topics, only=set(REQUIRED_FIELDS.values()), keep=("kafka_partition", "kafka_offset"))
    field = _by_topic({t: F.lit(f) for t, f in REQUIRED_FIELDS.items()})
    value = _by_topic({t: F.col(f"e.{f}") for t, f in REQUIRED_FIELDS.items()})
    checked = one_per_record(
        parsed.select("topic", "kafka_partition", "kafka_offset", field.alias("field"), value.isNull().alias("violates"))
    )
    side = out or run_folder(spark, "required-field-violations")
    checked.where("violates").drop("violates").write.mode("errorifexists").parquet(f"{side}/violations")
    return checked.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("violates"), 1)).alias("violations")
    )


def offset_spans(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition and block of offsets: what was read, and the gaps before and inside it.

    ``gaps`` lists runs of missing offsets as (first, last). Blocks keep a
    topic partition with very many records from becoming one task.
    """
    place = ["topic", "kafka_partition"]
    gap = lambda before, after: F.when(after > before + 1, F.struct((before + 1).alias("first"), (after - 1).alias("last")))
    offset = F.col("kafka_offset")
    dealt = records.where(offset.isNotNull()).select(*place, "kafka_offset", F.floor(offset / block).alias("block"))
    copies = dealt.repartition(*place, "block").groupBy(*place, "block", "kafka_offset").agg(F.count(F.lit(1)).alias("rows"))
    before = F.lag("kafka_offset").over(Window.partitionBy(*place, "block").orderBy("kafka_offset"))
    spans = copies.withColumn("gap", gap(before, offset)).groupBy(*place, "block").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("rows").alias("rows"),
        F.collect_list("gap").alias("gaps"),
    )
    reached = F.lag("last_offset").over(Window.partitionBy(*place).orderBy("block"))
    between = F.array_compact(F.array(gap(reached, F.col("first_offset"))))
    return spans.withColumn("gaps", F.concat(between, "gaps"))


def broker_offset_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Offsets per topic partition that were never read: lost records raise no error at the source.

    The runs of missing offsets are written to a side table, with their first and last offset.
    """
    side = out or run_folder(spark, "offset-audit")
    spans = write_snapshot(offset_spans(load_records(spark, root)), f"{side}/spans")
    write_snapshot(spans.select("topic", "kafka_partition", F.inline("gaps")), f"{side}/gaps")
    first, last, records = F.min("first_offset"), F.max("last_offset"), F.sum("records")
    return spans.groupBy("topic", "kafka_partition").agg(
        first.alias("first_offset"),
        last.alias("last_offset"),
        records.alias("records"),
        (F.sum("rows") - records).alias("copies"),
        (last - first + 1 - records).alias("missing"),
        F.sum(F.size("gaps").cast("long")).alias("gaps"),
    )


# --- orders across their stages --------------------------------------------

LIFECYCLE_TOPICS = (
    "order_placed_events",
    "order_preparation_events",
    "order_ready_events",
    "delivery_partner_assignment_events",
    "order_pickup_events",
    "order_delivery_events",
    "order_cancellation_events",
)
_LIFECYCLE_FIELDS = ("orderId", "timestamp", "restaurantId", "prepStartTime", "pickupTime", "actualDeliveryTime", "cancellationTime")


def _earliest_nulls_last(ts: Column, value: Column) -> Column:
    """Orderable struct whose minimum is the earliest non-null ``ts`` (null instants last)."""
    return F.struct(ts.isNull().alias("n"), ts.alias("t"), value.alias("v"))


def lifecycle_frame(records: DataFrame) -> DataFrame:
    """One row per order id: the time of each stage, the restaurant and the final status."""
    parsed = parse_union(records, LIFECYCLE_TOPICS, only=_LIFECYCLE_FIELDS).where(F.col("e.orderId").isNotNull())
    t = F.col("topic")

    def at(topic: str, field: str) -> Column:
        return F.when(t == topic, F.col(f"e.{field}"))

    placed = t == "order_placed_events"
    agg = parsed.groupBy(F.col("e.orderId").alias("orderId")).agg(
        F.min(F.when(placed, _earliest_nulls_last(F.col("e.timestamp"), F.col("e.restaurantId")))).alias("_first"),
        F.min(at("order_placed_events", "timestamp")).alias("placed_at"),
        F.min(at("order_preparation_events", "prepStartTime")).alias("prep_started_at"),
        F.min(at("order_ready_events", "pickupTime")).alias("ready_at"),
        F.min(at("delivery_partner_assignment_events", "timestamp")).alias("assigned_at"),
        F.min(at("order_pickup_events", "pickupTime")).alias("picked_up_at"),
        F.min(at("order_delivery_events", "actualDeliveryTime")).alias("delivered_at"),
        F.min(at("order_cancellation_events", "cancellationTime")).alias("cancelled_at"),
        F.max((t == "order_delivery_events").cast("int")).alias("_delivered"),
        F.max((t == "order_cancellation_events").cast("int")).alias("_cancelled"),
    )
    status = F.when(F.col("_delivered") == 1, "delivered").when(F.col("_cancelled") == 1, "cancelled").otherwise("open")
    return agg.select(
        "orderId",
        F.col("_first.v").alias("restaurantId"),
        "placed_at", "prep_started_at", "ready_at", "assigned_at", "picked_up_at", "delivered_at", "cancelled_at",
        status.alias("status"),
    )


def order_lifecycle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lifecycle table, one row per order, written keyed by orderId and read back."""
    lc = lifecycle_frame(load_records(spark, root, LIFECYCLE_TOPICS))
    return write_snapshot(lc, out or run_folder(spark, "order-lifecycle"), key="orderId")


def stage_minutes(lifecycle: DataFrame) -> DataFrame:
    """Mean minutes per stage and cancelled orders per restaurant, from lifecycle rows."""
    lc = lifecycle.where(F.col("restaurantId").isNotNull())
    return lc.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(minutes_between("prep_started_at", "placed_at")).alias("to_prep"),
        F.avg(minutes_between("ready_at", "prep_started_at")).alias("prep"),
        F.avg(minutes_between("picked_up_at", "ready_at")).alias("wait"),
        F.avg(minutes_between("delivered_at", "picked_up_at")).alias("ride"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
    )


def restaurant_stage_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Mean minutes each restaurant's orders spend from placement to prep, ready, pickup and door."""
    return stage_minutes(lifecycle_frame(load_records(spark, root, LIFECYCLE_TOPICS)))


def cancellation_rate_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Share of each restaurant's placed orders that have a cancellation record."""
    topics = ("order_placed_events", "order_cancellation_events")
    parsed = parse_union(load_records(spark, root, topics), topics, only=("orderId", "timestamp", "restaurantId"))
    parsed = parsed.where(F.col("e.orderId").isNotNull())
    per_order = parsed.groupBy(F.col("e.orderId").alias("orderId")).agg(
        F.min(
            F.when(F.col("topic") == "order_placed_events", _earliest_nulls_last(F.col("e.timestamp"), F.col("e.restaurantId")))
        ).alias("_first"),
        F.max((F.col("topic") == "order_cancellation_events").cast("int")).alias("_cancelled"),
    )
    placed = per_order.where(F.col("_first").isNotNull() & F.col("_first.v").isNotNull())
    out = placed.groupBy(F.col("_first.v").alias("restaurantId")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_cancelled").cast("long").alias("cancelled")
    )
    return out.withColumn("share", F.col("cancelled") / F.col("orders"))


# --- restaurant live status -------------------------------------------------

STATUS_TOPIC = "restaurant_status_events"
STATUS_COLUMNS = ("restaurantId", "updated_at", "capacity", "prepTime", "updates")


def offset_sets(records: DataFrame) -> DataFrame:
    """Which records there are, as one bitmap per block of 32,768 offsets of a topic's partition."""
    return records.groupBy("topic", "kafka_partition", F.bitmap_bucket_number("kafka_offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("kafka_offset")).alias("offsets")
    )


def not_in_sets(records: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``records`` whose offsets are missing from ``sets``."""
    at = F.bitmap_bit_position("kafka_offset")
    byte = F.conv(F.hex(F.substring("offsets", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    blocks = records.withColumn("block", F.bitmap_bucket_number("kafka_offset"))
    return blocks.join(sets, ["topic", "kafka_partition", "block"], "left").where(~seen).select(*records.columns)


def merge_live_status(state: DataFrame | None, applied: DataFrame | None, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert status records into the status table keyed by restaurantId.

    ``applied`` tells which records are already merged (see ``offset_sets``;
    about one bit a record), so a re-run over the same records changes nothing;
    an older record never replaces a newer one (latest ``timestamp``, then
    broker time, partition, offset). Returns the new state and the records now
    applied.
    """
    status = records.where(F.col("topic") == STATUS_TOPIC)
    recs = status if applied is None else not_in_sets(status, applied)
    parsed = parse_union(recs, [STATUS_TOPIC], keep=("broker_time", "kafka_partition", "kafka_offset"))
    rows = parsed.select(
        F.col("e.restaurantId").alias("restaurantId"),
        F.col("e.timestamp").alias("updated_at"),
        F.col("e.capacity").alias("capacity"),
        F.col("e.prepTime").cast("float").alias("prepTime"),
        "broker_time", "kafka_partition", "kafka_offset",
    ).where(F.col("restaurantId").isNotNull() & F.col("updated_at").isNotNull())
    rows = rows.dropDuplicates(["kafka_partition", "kafka_offset"])
    order = [F.col("updated_at"), F.col("broker_time"), F.col("kafka_partition"), F.col("kafka_offset")]
    fresh = latest_by_key(rows, ["restaurantId"], order, extra_aggs={"updates": F.count(F.lit(1))})
    if state is not None:
        fresh = state.unionByName(fresh)
        fresh = latest_by_key(fresh, ["restaurantId"], order, extra_aggs={"_all": F.sum("updates")}).withColumn(
            "updates", F.col("_all")
        ).drop("_all")
    sets = offset_sets(status)
    if applied is not None:
        both = applied.unionByName(sets)
        sets = both.groupBy("topic", "kafka_partition", "block").agg(F.bitmap_or_agg("offsets").alias("offsets"))
    return fresh, sets


def restaurant_live_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each restaurant's current capacity and prep time, upserted from its status records.

    With ``out``, the status table standing there is merged into and moves on to a new snapshot.
    """
    folder = out or run_folder(spark, "restaurant-live-status")
    standing = read_current(spark, folder, "status"), read_current(spark, folder, "applied")
    state, applied = merge_live_status(*standing, load_records(spark, root, [STATUS_TOPIC]))
    written = publish(spark, folder, {"status": state, "applied": applied})
    return written["status"].select(*STATUS_COLUMNS)


# --- reference SQL (DuckDB over views named after the tables) -----------------
# Records are parsed with DuckDB's JSON functions under the same rules: a body
# that is not valid UTF-8 or not one JSON object gives nulls; text fields take
# JSON strings; instants are zoned ISO text or integer epoch seconds.


def _records_sql(topics: Iterable[str]) -> str:
    names = ", ".join(f"'{t}'" for t in topics)
    return f"""
SELECT topic, broker_time, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s END END AS o
FROM (SELECT topic, broker_time, try(decode(value)) AS s
      FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, value, broker_time FROM topic_messages
            WHERE topic IN ({names})))
"""


def _text_sql(field: str) -> str:
    return (
        f"CASE WHEN json_type(o, '$.{field}') = 'VARCHAR' THEN json_extract_string(o, '$.{field}') "
        f"WHEN json_type(o, '$.{field}') <> 'NULL' THEN CAST(json_extract(o, '$.{field}') AS VARCHAR) END"
    )


def _instant_sql(field: str) -> str:
    return (
        f"CASE json_type(o, '$.{field}') "
        f"WHEN 'VARCHAR' THEN try_cast(json_extract_string(o, '$.{field}') AS TIMESTAMPTZ) "
        # Exact integer microseconds: DuckDB's to_timestamp goes through a double.
        f"WHEN 'BIGINT' THEN CAST(make_timestamp(CAST(json_extract(o, '$.{field}') AS BIGINT) * 1000000) AS TIMESTAMPTZ) "
        f"WHEN 'UBIGINT' THEN CAST(make_timestamp(CAST(json_extract(o, '$.{field}') AS BIGINT) * 1000000) AS TIMESTAMPTZ) END"
    )


ORDER_LIFECYCLE_SQL = f"""
WITH p AS (SELECT topic, {_text_sql('orderId')} AS orderId, {_text_sql('restaurantId')} AS rid,
                  {_instant_sql('timestamp')} AS ts, {_instant_sql('prepStartTime')} AS prep,
                  {_instant_sql('pickupTime')} AS pick, {_instant_sql('actualDeliveryTime')} AS act,
                  {_instant_sql('cancellationTime')} AS canc
           FROM ({_records_sql(LIFECYCLE_TOPICS)}))
SELECT orderId,
       first(rid ORDER BY ts NULLS LAST) FILTER (WHERE topic = 'order_placed_events') AS restaurantId,
       min(ts) FILTER (WHERE topic = 'order_placed_events') AS placed_at,
       min(prep) FILTER (WHERE topic = 'order_preparation_events') AS prep_started_at,
       min(pick) FILTER (WHERE topic = 'order_ready_events') AS ready_at,
       min(ts) FILTER (WHERE topic = 'delivery_partner_assignment_events') AS assigned_at,
       min(pick) FILTER (WHERE topic = 'order_pickup_events') AS picked_up_at,
       min(act) FILTER (WHERE topic = 'order_delivery_events') AS delivered_at,
       min(canc) FILTER (WHERE topic = 'order_cancellation_events') AS cancelled_at,
       CASE WHEN bool_or(topic = 'order_delivery_events') THEN 'delivered'
            WHEN bool_or(topic = 'order_cancellation_events') THEN 'cancelled' ELSE 'open' END AS status
FROM p
WHERE orderId IS NOT NULL
GROUP BY orderId
"""

RESTAURANT_STAGE_MINUTES_SQL = f"""
WITH lc AS ({ORDER_LIFECYCLE_SQL})
SELECT restaurantId, count(*) AS orders,
       avg((epoch_us(prep_started_at) - epoch_us(placed_at)) / 60000000.0) AS to_prep,
       avg((epoch_us(ready_at) - epoch_us(prep_started_at)) / 60000000.0) AS prep,
       avg((epoch_us(picked_up_at) - epoch_us(ready_at)) / 60000000.0) AS wait,
       avg((epoch_us(delivered_at) - epoch_us(picked_up_at)) / 60000000.0) AS ride,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled
FROM lc
WHERE restaurantId IS NOT NULL
GROUP BY 1
"""

REQUIRED_FIELD_VIOLATIONS_SQL = f"""
WITH p AS (SELECT topic,
                  CASE topic WHEN 'order_placed_events' THEN {_text_sql('orderId')} ELSE {_text_sql('id')} END AS v
           FROM ({_records_sql(REQUIRED_FIELDS)}))
SELECT topic, CASE topic WHEN 'order_placed_events' THEN 'orderId' ELSE 'id' END AS field,
       count(*) AS records, count(*) FILTER (WHERE v IS NULL) AS violations
FROM p
GROUP BY topic
"""

LANDED_ROWS_PER_TOPIC_SQL = f"""
WITH p AS (SELECT topic, {_instant_sql('timestamp')} AS ts FROM ({_records_sql(TOPICS)}))
SELECT topic, count(*) AS landed_rows, count(*) FILTER (WHERE ts IS NULL) AS null_time_rows
FROM p
GROUP BY topic
"""

LATE_ROWS_BY_HOUR_SQL = f"""
WITH p AS (SELECT {_instant_sql('timestamp')} AS ts, broker_time FROM ({_records_sql(['order_placed_events'])})),
     c AS (SELECT DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000.0) AS INTEGER) AS d,
                  CAST(floor(((epoch_us(ts) // 1000000) % 86400) / 3600) AS INTEGER) AS h,
                  epoch_us(broker_time) - epoch_us(ts) > 600000000 AS late
           FROM p)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       h AS hour, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows
FROM c
GROUP BY 1, 2, 3, 4
"""

CANCELLATION_RATE_BY_RESTAURANT_SQL = f"""
WITH p AS (SELECT topic, {_text_sql('orderId')} AS orderId, {_text_sql('restaurantId')} AS rid,
                  {_instant_sql('timestamp')} AS ts
           FROM ({_records_sql(['order_placed_events', 'order_cancellation_events'])})),
     per AS (SELECT orderId,
                    first(rid ORDER BY ts NULLS LAST) FILTER (WHERE topic = 'order_placed_events') AS rid,
                    bool_or(topic = 'order_placed_events') AS placed,
                    bool_or(topic = 'order_cancellation_events') AS cancelled
             FROM p WHERE orderId IS NOT NULL GROUP BY orderId)
SELECT rid AS restaurantId, count(*) AS orders, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS share
FROM per
WHERE placed AND rid IS NOT NULL
GROUP BY 1
"""

BROKER_OFFSET_AUDIT_SQL = """
WITH r AS (SELECT topic, kafka_partition, kafka_offset, count(*) AS n
           FROM topic_messages WHERE kafka_offset IS NOT NULL GROUP BY 1, 2, 3),
     g AS (SELECT *, kafka_offset - lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) > 1 AS gap FROM r)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS copies, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE gap) AS gaps
FROM g
GROUP BY 1, 2
"""
