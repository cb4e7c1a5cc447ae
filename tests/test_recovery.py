"""The lenient reading of broker records, rule by rule, and against a plain JSON reader over the tables."""

import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType, TimestampType

from deliverlake.functions.events import payload_text
from deliverlake.plans import recovery
from deliverlake.topics import TOPICS, topic_schema

KIND = "orderId STRING, timestamp TIMESTAMP, amount DOUBLE, capacity INT, paid BOOLEAN, at STRUCT<lat: DOUBLE, lon: DOUBLE>"


@pytest.mark.parametrize("text, want", [
    # Made-up messages.
    ('{"orderId":"a","timestamp":"2026-03-30T12:00:00Z","amount":1.5,"capacity":3}', ("a", 1774872000, 1.5, 3, None, None)),
    ('[{"orderId":"a","capacity":3}]', ("a", None, None, 3, None, None)),
    (' [ {"orderId":"a]"} ] ', ("a]", None, None, None, None, None)),
    ('[{"orderId":"a"},{"orderId":"b"}]', None),
    ("[5]", None), ("[]", None), ('{"orderId":"a"', None), ("", None), (None, None),
    ('{"ORDERID":"a","Amount":"2e1","capacity":"7"}', ("a", None, 20.0, 7, None, None)),
    ('{"orderId":null,"ORDERID":"a"}', (None, None, None, None, None, None)),
    ('{"amount":" 2","capacity":"2.5","paid":"true","Paid":true}', (None, None, None, None, None, None)),
    ('{"timestamp":"1774872000"}', (None, 1774872000, None, None, None, None)),
    ('{"timestamp":1774872000000}', (None, 1774872000, None, None, None, None)),
    ('{"Timestamp":"1774872000000"}', (None, 1774872000, None, None, None, None)),
    ('{"timestamp":99999999999}', (None, 99999999999, None, None, None, None)),
    ('{"at":{"Lat":"1.5","lon":2}}', (None, None, None, None, None, (1.5, 2.0))),
    ('{"AT":[{"lat":1,"lon":"x"}],"paid":false}', (None, None, None, None, False, (1.0, None))),
])
def test_rules(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string").repartition(1)
    e = df.select(recovery.read_leniently(F.col("t"), StructType.fromDDL(KIND)).alias("e"))
    (row,) = e.select("e.orderId", F.unix_seconds("e.timestamp"), "e.amount", "e.capacity", "e.paid", "e.at", F.col("e").isNull().alias("none")).collect()
    got = None if row.none else (*row[:5], row.at and tuple(row.at))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_fields_of_the_tables(spark, tmp_path, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r.topic, r.field): r.recovered for r in recovery.recover_misread_fields(spark, root, str(tmp_path / "out")).collect()}
    records = spark.read.parquet(f"{root}/topic_messages.parquet").dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    want = Counter()
    for r in records.select("topic", payload_text("value").alias("text")).collect():
        if r.topic in TOPICS:
            want.update((r.topic, f) for f in slips(r.text, topic_schema(r.topic)))
    assert got == dict(want) and got
    topic = next(t for t, _ in got)
    rows = spark.read.parquet(str(tmp_path / "out" / "rows" / topic))
    assert rows.columns == [*topic_schema(topic).names, "year", "month", "day", "hour"]


def slips(text, schema):
    """Names of the fields that gain or change a value when the slips are forgiven."""
    try:
        value = json.loads(text or "")
    except ValueError:
        return []
    wrapped = isinstance(value, list) and len(value) == 1 and isinstance(value[0], dict)
    value = value[0] if wrapped else value
    if not isinstance(value, dict):
        return []
    out = []
    for f in schema.fields:
        same = [k for k in value if k.lower() == f.name.lower()]
        exact = f.name in value
        x = value[f.name] if exact else value[same[0]] if same else None
        if isinstance(f.dataType, StructType):
            changed = isinstance(x, dict) and (wrapped or not exact or slips(json.dumps(x), f.dataType))
        elif isinstance(f.dataType, StringType):
            changed = x is not None and (wrapped or not exact)
        elif isinstance(f.dataType, BooleanType):
            changed = isinstance(x, bool) and (wrapped or not exact)
        else:
            quoted = isinstance(x, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", x)
            number = json.loads(x) if quoted else x
            numeric = isinstance(number, (int, float)) and not isinstance(number, bool)
            whole = isinstance(number, int)
            fits = numeric and (whole or f.dataType.typeName() in ("double", "float"))
            if isinstance(f.dataType, TimestampType):
                fits = numeric and whole
                instant = isinstance(x, str) and not quoted and re.match(r"\d{4}-\d\d-\d\dT", x)
                changed = (fits and (quoted or wrapped or not exact or number >= 10**11)) or (instant and (wrapped or not exact))
            else:
                changed = fits and (quoted or wrapped or not exact)
        if changed:
            out.append(f.name)
    return out
