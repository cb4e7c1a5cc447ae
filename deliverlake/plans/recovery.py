"""A second, lenient reading of broker records for values that the strict one lost or misread.

The landing reads messages strictly: a number in quotes, a key in the wrong case, an
object inside an array or an epoch in milliseconds leaves a null or a wrong value.
Here every message is read again with just these slips forgiven, and compared field
by field with the strict reading. Records that gain or change a value are written
per topic as complete rows, ready for landing again. Landed tables stay as they are.

The lenient reading looks at a message's members as variants, which keep the
difference between a number and a number in quotes whatever the field's type.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from deliverlake.functions.columns import let
from deliverlake.functions.events import RECORD_COORDINATES, parse_strictly, payload_text, with_calendar
from deliverlake.session import run_folder
from deliverlake.sources.broker import captured_records
from deliverlake.streaming.ingest import records_path
from deliverlake.topics import CALENDAR_COLUMNS, TOPICS, topic_schema

#: Epochs from here on are milliseconds; as seconds they would lie beyond the year 5000.
FIRST_MILLIS = 100_000_000_000
TOPICS_AT_ONCE = 4

_MEMBERS = MapType(StringType(), VariantType())
_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def _object_text(text: Column) -> Column:
    """``text``, or the one object inside it if it is an array of just that."""
    alone = let(parse_strictly(text, ArrayType(_MEMBERS)), lambda a: (F.size(a) == 1) & a[0].isNotNull())
    inside = F.regexp_extract(text, r"(?s)\A\s*\[(.*)\]\s*\z", 1)
    return F.when(text.rlike(r"\A\s*\[") & alone, inside).otherwise(text)


def _member(members: Column, name: str) -> Column:
    """The member called ``name``, or without one, a member whose name differs only in case."""
    alike = F.filter(F.map_entries(members), lambda e: F.lower(e["key"]) == name.lower())
    return F.when(F.map_contains_key(members, name), F.try_element_at(members, F.lit(name))).otherwise(F.get(alike, F.lit(0))["value"])


def _number_text(value: Column) -> Column:
    """A variant as JSON text, without the quotes around a text that is a number."""
    quoted = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return let(quoted, lambda q: F.when(q.rlike(_NUMBER), q).otherwise(F.to_json(value)))


def _instant(text: Column) -> Column:
    epoch = F.when(text.rlike(r"\A[0-9]{12,18}\z"), text.cast("bigint"))
    return F.when(epoch >= FIRST_MILLIS, F.timestamp_millis(epoch)).otherwise(parse_strictly(text, TimestampType()))


def _scalar(value: Column, kind: DataType) -> Column:
    """A variant as text, truth value or number."""
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(F.nullif(F.to_json(value), F.lit("null")))
    if isinstance(kind, BooleanType):
        return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    form = r"\A-?[0-9]+\z" if isinstance(kind, IntegralType) else _NUMBER
    return let(_number_text(value), lambda text: F.when(text.rlike(form), text.try_cast(kind)))


def _field(strict: Column, value: Column, kind: DataType) -> Column:
    """One field from its strict reading and its variant."""
    if isinstance(kind, StructType):
        return let(F.to_json(value), lambda text: read_leniently(text, kind))
    if isinstance(kind, TimestampType):
        return F.coalesce(let(_number_text(value), _instant), strict)
    return F.coalesce(strict, _scalar(value, kind))


def read_leniently(text: Column, schema: StructType) -> Column:
    """JSON ``text`` as ``schema``, with the slips above forgiven; null unless it holds an object."""
    both = lambda t: F.struct(parse_strictly(t, schema).alias("strict"), parse_strictly(t, _MEMBERS).alias("members"))

    def fields(r: Column) -> Column:
        field = lambda f: let(_member(r["members"], f.name), lambda value: _field(r["strict"][f.name], value, f.dataType))
        return F.when(r["strict"].isNotNull(), F.struct(*[field(f).alias(f.name) for f in schema.fields]))

    return let(let(_object_text(text), both), fields)


def recovered_records(records: DataFrame, topic: str) -> DataFrame:
    """Record coordinates, ``event`` (the lenient reading) and ``recovered``, the fields in which it differs.

    Only records of ``topic`` with such a field, each once.
    """
    schema = topic_schema(topic)
    readings = lambda text: F.struct(parse_strictly(text, schema).alias("strict"), read_leniently(text, schema).alias("event"))

    def compared(r: Column) -> Column:
        differs = [F.when(~r["event"][n].eqNullSafe(r["strict"][n]), F.lit(n)) for n in schema.names]
        kept = lambda names: F.struct(F.when(F.size(names) > 0, r["event"]).alias("event"), names.alias("recovered"))
        return let(F.array_compact(F.array(*differs)), kept)

    read = records.where(F.col("topic") == topic).select(*RECORD_COORDINATES, let(let(payload_text("value"), readings), compared).alias("found"))
    # Copies go first, so that the filter needs no reading of its own. Records without a find are only their coordinates here.
    once = read.dropDuplicates(list(RECORD_COORDINATES))
    return once.where(F.size("found.recovered") > 0).select(*RECORD_COORDINATES, "found.*")


def recover_topics(records: DataFrame, folder: str) -> DataFrame:
    """Write the repaired rows of each topic below ``folder``/rows; returns ``topic, field, recovered`` (records)."""
    spark = records.sparkSession

    def recover(topic: str) -> DataFrame:
        recovered_records(records, topic).write.parquet(f"{folder}/found/{topic}")
        found = spark.read.parquet(f"{folder}/found/{topic}")
        rows = with_calendar(found.select("event.*"))
        rows.write.partitionBy(*CALENDAR_COLUMNS).parquet(f"{folder}/rows/{topic}")
        fields = found.select(F.lit(topic).alias("topic"), F.explode("recovered").alias("field"))
        return fields.groupBy("topic", "field").agg(F.count("*").alias("recovered"))

    with ThreadPoolExecutor(TOPICS_AT_ONCE) as pool:
        counts = list(pool.map(recover, TOPICS))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def recover_misread_fields(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per topic and field, the records in which a lenient reading finds what the strict one lost or misread."""
    return recover_topics(captured_records(spark, records_path(root)), out or run_folder(spark, "recovered-fields"))
