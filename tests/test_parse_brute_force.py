"""Parsing of the captured broker records against a brute-force Python parser of the same rules.

The Python side follows the parsing rules directly: one row per record; a
null, empty or malformed value, or anything but one JSON object, gives a row
of nulls; keys match case-sensitively; a field of the wrong JSON type is null
alone; numbers, booleans, arrays and objects in text fields become compact
JSON text; instants are ISO-8601 text with a zone or integer epoch seconds.
"""

import datetime as dt
import json
import math
import os
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlake.functions.events import RECORD_COORDINATES, parse_topic
from deliverlake.sources.broker import captured_records
from deliverlake.topics import TOPICS, topic_schema

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _instant(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x * 1_000_000
    if isinstance(x, str):
        try:
            t = dt.datetime.fromisoformat(x)
        except ValueError:
            return None
        if t.tzinfo is None:
            return None
        d = t - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    return None


def _text(x):
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, float)):
        return repr(x)
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def convert(x, t):
    if x is None:
        return None
    if isinstance(t, T.StringType):
        return _text(x)
    if isinstance(t, (T.IntegerType, T.LongType)):
        bits = 31 if isinstance(t, T.IntegerType) else 63
        ok = isinstance(x, int) and not isinstance(x, bool) and -(2**bits) <= x < 2**bits
        return x if ok else None
    if isinstance(t, (T.DoubleType, T.FloatType)):
        if isinstance(x, bool) or not isinstance(x, (int, float)):
            return None
        v = float(x)
        return struct.unpack("f", struct.pack("f", v))[0] if isinstance(t, T.FloatType) else v
    if isinstance(t, T.BooleanType):
        return x if isinstance(x, bool) else None
    if isinstance(t, T.TimestampType):
        return _instant(x)
    if isinstance(t, T.StructType):
        return tuple(convert(x.get(f.name), f.dataType) for f in t.fields) if isinstance(x, dict) else None
    raise TypeError(t)


def brute_force(value, schema):
    obj = None
    if value is not None:
        try:
            obj = json.loads(value.decode("utf-8", "replace"))
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        return tuple(None for _ in schema.fields)
    return tuple(convert(obj.get(f.name), f.dataType) for f in schema.fields)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 5)
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, schema):
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.unix_micros(c).alias(f.name) if isinstance(f.dataType, T.TimestampType) else c)
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(norm(tuple(x) if isinstance(x, T.Row) else x) for x in r))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_topic_parses_as_the_rules_say(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "topic_messages.parquet")
    table = pq.read_table(path, columns=["topic", "kafka_partition", "kafka_offset", "value"]).to_pylist()
    seen, by_topic = set(), {}
    for r in table:
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k not in seen:
            seen.add(k)
            by_topic.setdefault(r["topic"], []).append(r["value"])
    recs = captured_records(spark, path).dropDuplicates(list(RECORD_COORDINATES))
    for topic in TOPICS:
        schema = topic_schema(topic)
        want = sorted((norm(brute_force(v, schema)) for v in by_topic.get(topic, [])), key=repr)
        got = sorted(spark_rows(parse_topic(recs.where(F.col("topic") == topic), topic), schema), key=repr)
        assert got == want, topic
