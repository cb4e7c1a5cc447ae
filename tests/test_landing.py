"""Streaming landing over captured records: exactly once, late rows kept, null partition, restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from deliverlake.plans.exports import StreamingSinkFolderError, append_batch, export_csv, export_orc
from deliverlake.streaming.landing import MIN_STATE_PARTS, LandingLayout, landing_settings, read_landed, start_landing, supervise
from deliverlake.sources.broker import RECORD_SCHEMA, captured_stream, kafka_options

TOPIC = "order_cancellation_events"


def write_records(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(folder)


def record(offset, ts_text, order, broker):
    # Made-up cancellation messages.
    payload = None if ts_text is None else f'{{"timestamp":{ts_text},"orderId":"{order}","status":"CANCELLED"}}'.encode()
    return (TOPIC, 0, offset, order, payload, broker)


def land(spark, capture, layout):
    q = start_landing(captured_stream(spark, capture), TOPIC, layout.table(TOPIC), layout.checkpoint(TOPIC), available_now=True)
    supervise(spark, {TOPIC: q}, timeout_s=300)


def files(folder):
    return {os.path.join(b, n) for b, _, ns in os.walk(folder) for n in ns if "_spark_metadata" not in b and not n.startswith(".")}


def test_landing_exactly_once_and_late_rows(spark, tmp_path):
    capture, layout = str(tmp_path / "capture"), LandingLayout(str(tmp_path / "events"), str(tmp_path / "cp"))
    b = dt.datetime(2026, 3, 30, 12, 5)
    first = [
        record(0, '"2026-03-30T12:00:00Z"', "o1", b),
        record(0, '"2026-03-30T12:00:00Z"', "o1", b),  # a replayed copy of offset 0
        record(1, '"2025-03-30T12:00:00Z"', "o2", b),  # same hour a year earlier
        record(2, None, "o3", b),  # tombstone: a row of nulls
    ]
    write_records(spark, capture, first)
    land(spark, capture, layout)
    write_records(spark, capture, [record(3, '"2026-03-30T01:00:00Z"', "o4", b + dt.timedelta(hours=1))])  # 12 h late
    land(spark, capture, layout)
    before = files(layout.output_root)
    land(spark, capture, layout)  # idle restart
    assert files(layout.output_root) == before

    got = read_landed(spark, layout.table(TOPIC), TOPIC)
    rows = sorted((r.orderId, r.year, r.hour) for r in got.collect() if r.orderId)
    assert rows == [("o1", 2026, 12), ("o2", 2025, 12), ("o4", 2026, 1)]
    assert got.count() == 4 and got.where(F.col("timestamp").isNull()).count() == 1
    names = os.listdir(layout.table(TOPIC))
    assert {"year=2025", "year=2026", "year=__HIVE_DEFAULT_PARTITION__"} <= set(names)


def test_kafka_options():
    opts = kafka_options("broker:9092", ["a", "b"], "earliest", {"kafka.security.protocol": "SASL_SSL"})
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.security.protocol": "SASL_SSL",
    }
    with pytest.raises(ValueError):
        kafka_options("broker:9092", [])


def odd_orders(spark):
    rows = [
        (dt.datetime(2026, 3, 1, 10, 0, 0, 123456), "a,b", "x\"y\nz", 1.5, {"lat": 52.1, "lon": None}, 2026, 3, 1, 10),
        (None, "", None, None, None, None, None, None, None),
        (dt.datetime(2026, 3, 1, 10, 0, 0, 123456), "a,b", "x\"y\nz", 1.5, {"lat": 52.1, "lon": None}, 2026, 3, 1, 10),
    ]
    schema = "timestamp timestamp, eventType string, itemIds string, totalAmount double, deliveryAddress struct<lat:double,lon:double>, year int, month int, day int, hour int"
    far = spark.sql("select timestamp_micros(1709288130000000000) as timestamp, 'late' eventType, '[]' itemIds, 2.0 totalAmount, named_struct('lat', 1.0d, 'lon', 2.0d) deliveryAddress, 56135 year, 3 month, 9 day, 10 hour")
    return spark.createDataFrame(rows, schema).unionByName(far)


def multiset(df):
    cols = [F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in df.columns]
    return sorted(map(str, df.select(*cols).collect()))


def test_orc_and_csv_round_trip(spark, tmp_path):
    df = odd_orders(spark)
    assert multiset(export_orc(df, str(tmp_path / "orc"))) == multiset(df)
    back = export_csv(df, str(tmp_path / "csv"))
    assert back.schema["deliveryAddress"].dataType.typeName() == "string"
    text = {52.1: '{"lat":52.1,"lon":null}', 1.0: '{"lat":1.0,"lon":2.0}'}
    want = df.withColumn(
        "deliveryAddress",
        F.when(F.col("deliveryAddress").isNull(), None).otherwise(
            F.when(F.col("deliveryAddress.lat") == 52.1, text[52.1]).otherwise(text[1.0])
        ),
    )
    assert multiset(back) == multiset(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exports_round_trip_the_order_table(spark, tmp_path, scale):
    from deliverlake.plans.exports import export_orders_csv, export_orders_orc

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    orders = spark.read.parquet(f"{root}/order_placed_events.parquet")
    assert multiset(export_orders_orc(spark, root, str(tmp_path / "orc"))) == multiset(orders)
    want = orders.withColumn("deliveryAddress", F.to_json("deliveryAddress", {"ignoreNullFields": "false"}))
    assert multiset(export_orders_csv(spark, root, str(tmp_path / "csv"))) == multiset(want)


def test_batch_append_doubles_and_refuses_sink_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    target = str(tmp_path / "archive")
    append_batch(df, target)
    append_batch(df, target)
    assert sorted(map(str, spark.read.parquet(target).collect())) == sorted(map(str, df.collect() * 2))
    sink = tmp_path / "sink"
    (sink / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(StreamingSinkFolderError):
        append_batch(df, str(sink))


def test_state_parts_follow_the_cores(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        for given, wanted in (("100000", max(MIN_STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)), ("3", 3)):
            spark.conf.set(key, given)
            with landing_settings(spark):
                assert int(spark.conf.get(key)) == wanted
            assert spark.conf.get(key) == given
    finally:
        spark.conf.set(key, before)
