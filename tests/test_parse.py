"""Parsing broker records: one row per record, Spark's permissive JSON rules, UTC calendar."""

from pyspark.sql import functions as F

from deliverlake.functions.events import parse_topic, payload_text
from deliverlake.functions.time import calendar_columns, minutes_between_whole_seconds, utc_week_start


def records(spark, topic, payloads):
    rows = [(topic, 0, i, None, None if p is None else (p if isinstance(p, bytes) else p.encode()), None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_key string, value binary, broker_time timestamp"
    )


def test_parse_cases(spark):
    # Made-up messages covering the parser's rules.
    msgs = [
        '{"timestamp":"2024-03-01T10:15:30.123456Z","restaurantId":"r1","capacity":5,"prepTime":7.5}',
        '{"timestamp":"2024-03-01T00:15:30+01:00","restaurantId":"r2"}',
        '{"timestamp":1709288130,"restaurantId":"r3"}',
        '{"timestamp":"1709288130","restaurantId":"r4","capacity":"5"}',
        '{"timestamp":"2024-03-01T10:15:30Z","restaurantId":7,"capacity":3.5}',
        '{"RestaurantId":"x","extra":1}',
        '[{"restaurantId":"r5"}]',
        '{"restaurantId":',
        "",
        None,
        b'{"restaurantId":"caf\xc3\xa9"}',
    ]
    out = parse_topic(records(spark, "restaurant_status_events", msgs), "restaurant_status_events", keep=("kafka_offset",))
    rows = {r.kafka_offset: r for r in out.select("kafka_offset", F.unix_micros("timestamp").alias("t"), "restaurantId", "capacity", "prepTime", "year", "month", "day", "hour").collect()}
    assert len(rows) == len(msgs)
    assert rows[0].t == 1709288130123456 and rows[0].capacity == 5 and rows[0].hour == 10
    assert (rows[1].year, rows[1].month, rows[1].day, rows[1].hour) == (2024, 2, 29, 23)
    assert rows[2].t == 1709288130000000
    assert rows[3].t is None and rows[3].capacity is None and rows[3].restaurantId == "r4"
    assert rows[4].restaurantId == "7" and rows[4].capacity is None
    for i in (5, 6, 7, 8, 9):
        assert rows[i].restaurantId is None and rows[i].t is None and rows[i].year is None
    assert rows[10].restaurantId == "café"
    assert out.columns[-4:] == ["year", "month", "day", "hour"]


def test_payload_text_replaces_invalid_utf8(spark):
    df = spark.createDataFrame([(b"ab\xff\xfecd\xe2\x82",), (b"",), (None,)], "value binary")
    got = [r.p for r in df.select(payload_text("value").alias("p")).collect()]
    assert got == [b"ab\xff\xfecd\xe2\x82".decode("utf-8", "replace"), "", None]


def test_calendar_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_micros(1709251200000000) as ts")  # 2024-03-01 00:00 UTC
        r = df.select(*[c.alias(n) for n, c in calendar_columns("ts").items()]).first()
        assert (r.year, r.month, r.day, r.hour) == (2024, 3, 1, 0)
        monday = df.select(F.unix_micros(utc_week_start("ts")).alias("m")).first().m
        assert monday == 1708905600000000  # Monday 2024-02-26 00:00 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_minutes_floor_each_instant(spark):
    df = spark.sql(
        "select timestamp'2024-01-01 10:00:00.9' a, timestamp'2024-01-01 10:01:00.1' b, cast(null as timestamp) c"
    )
    r = df.select(
        minutes_between_whole_seconds("b", "a").alias("fwd"),
        minutes_between_whole_seconds("a", "b").alias("back"),
        minutes_between_whole_seconds("c", "a").alias("none"),
    ).first()
    assert (r.fwd, r.back, r.none) == (1.0, -1.0, None)
