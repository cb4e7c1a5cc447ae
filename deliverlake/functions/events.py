"""Turning broker records into typed event rows.

A record's ``value`` is the UTF-8 bytes of one JSON object. What the landed
tables hold follows from a strict reading of it:

* one record always gives one row; a null, empty or malformed value, or
  anything but a JSON object, gives a row of nulls;
* keys match case-sensitively, unknown keys are ignored;
* a field of the wrong JSON type is null on its own, the others survive;
  a number, boolean, array or object in a text field keeps its compact JSON text;
* instants are ISO-8601 text with a zone, or integer epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

from deliverlake.functions.columns import let
from deliverlake.functions.time import calendar_columns
from deliverlake.topics import CALENDAR_COLUMNS, topic_schema

RECORD_COORDINATES: tuple[str, ...] = ("topic", "kafka_partition", "kafka_offset")


def payload_text(value: str | Column = "value") -> Column:
    """The message body as text: UTF-8, each invalid byte sequence replaced by U+FFFD.

    A null value stays null and zero bytes give ''. White space, case and
    escapes are left as they are.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX",
}
_END = "end of text"


def parse_strictly(text: Column, kind: DataType) -> Column:
    """JSON ``text`` as ``kind``; null unless it is exactly one complete value of that shape.

    Spark's reader stops after the first value and ignores what follows. Here
    the text is put inside an object with an end marker behind it: a text that
    stops early or goes on leaves the marker unread. A text that adds members of
    its own to that object is told by their number, looked at only where an
    object or array closes in front of a comma and a key.
    """
    wrapped = F.concat(F.lit('{"e":'), text, F.lit(f',"{_END}":1}}'))
    whole = StructType().add("e", kind).add(_END, IntegerType())
    read = F.from_json(wrapped, whole, _STRICT)
    may_add = text.rlike(r'[\]}]\s*,\s*"')
    alone = F.when(may_add, F.size(F.json_object_keys(wrapped)) == 2).otherwise(True)
    return let(read, lambda r: F.when((r[_END] == 1) & alone, r["e"]))


def parse_payload(text: Column, topic: str) -> Column:
    """The topic's struct parsed from JSON text; never raises."""
    return parse_strictly(text, topic_schema(topic))


def with_calendar(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Append ``year, month, day, hour`` of ``ts_col`` in UTC."""
    return df.withColumns(calendar_columns(ts_col))


def parse_topic(records: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of one topic: its fields in schema order, then the calendar columns.

    ``records`` holds broker records (``value`` binary). ``keep`` names record
    columns carried along in front of the fields (for example the record
    coordinates or ``broker_time``); the landed table itself keeps none.
    Works on batch and streaming frames alike.
    """
    event = parse_payload(payload_text("value"), topic).alias("event")
    parsed = records.select(*keep, event).select(*keep, "event.*")
    return with_calendar(parsed)


def landed_projection(parsed: DataFrame, topic: str) -> DataFrame:
    """Drop carried record columns, leaving exactly the landed table's columns."""
    names = [f.name for f in topic_schema(topic).fields] + list(CALENDAR_COLUMNS)
    return parsed.select(*names)
