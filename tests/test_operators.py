"""Versions, ordered sequences and text repair against brute-force Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from deliverlake.functions.text import repair_escaped_text
from deliverlake.operators.versions import current_orders, latest_by_key


def test_current_orders_latest_then_amount(spark):
    t1, t2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 11)
    df = spark.createDataFrame(
        [("o1", t1, 5.0), ("o1", t2, 1.0), ("o2", t2, 3.0), ("o2", t2, 4.0), ("o3", None, 2.0), ("o3", t1, 1.0), (None, t2, 9.0)],
        "orderId string, timestamp timestamp, totalAmount double",
    )
    got = {r.orderId: r.totalAmount for r in current_orders(df).collect()}
    assert got == {"o1": 1.0, "o2": 4.0, "o3": 1.0}


def test_distinct_rows_matches_drop_duplicates(spark):
    from deliverlake.operators.merge import distinct_rows

    df = spark.createDataFrame(
        [("a", 1, "x" * 5000), ("a", 1, "x" * 5000), ("a", 1, "y"), ("b", None, None), ("b", None, None)],
        "k string, v int, long_text string",
    )
    got = sorted(map(str, distinct_rows(df, ["k", "v"]).collect()))
    want = sorted(map(str, df.dropDuplicates().select("k", "v").collect()))
    assert got == want and len(got) == 3


def test_distinct_rows_tells_nulls_of_neighbours_apart(spark):
    from deliverlake.operators.merge import distinct_rows

    rows = [("a", 5.0, None, (1.0, None)), ("a", None, 5.0, (1.0, None)), ("a", None, 5.0, (None, 1.0)), ("a", None, 5.0, (None, 1.0))]
    df = spark.createDataFrame(rows, "k string, x double, y double, at struct<lat: double, lon: double>")
    assert distinct_rows(df, ["k"]).count() == 3


def test_latest_by_key_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "k string, v int")
    got = {r.k: (r.v, r.n) for r in latest_by_key(df, ["k"], [F.col("v")], {"n": F.count(F.lit(1))}).collect()}
    assert got == {"a": (3, 2), "b": (2, 1)}


def _pings():
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    rows = []
    # One hot courier with pings over many hours, gaps of all sizes, and ties.
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rnd.choice([0, 30, 300, 1799, 1800, 1801, 5000, 86400]))
        rows.append(("hot", t, rnd.random()))
    for c in ("c1", "c2"):
        t = base
        for _ in range(20):
            t += dt.timedelta(minutes=rnd.choice([1, 10, 45]))
            rows.append((c, t, rnd.random()))
    return rows


@pytest.mark.parametrize(
    "raw, want",
    [
        ('"caf\\303\\251"', "café"),
        ("caf\\xc3\\xa9", "café"),
        ("a\\tb", "a\tb"),
        ("a\\\\101", "a\\101"),
        ("a\\qb", "a\\qb"),
        ('""x""', "x"),
        ('\\"hi\\"', "hi"),
        ("", ""),
        (None, None),
        ("\\377", None),
        ("café", None),
        ("€", None),
        ("ends\\", None),
        ("a\\\nb\\n\\r\\a\\b\\f\\v\\'", "ab\n\r\a\b\f\v'"),
        ("\\7x\\07x\\0071", "\ax\ax\a1"),
        ("\\400", None),
        ("\\x4", None),
        ("\\xzz", None),
        ("\\u00c3\\U000000a9 \\\\u00c3", "é \\u00c3"),
        ("\\N{LATIN SMALL LETTER A}\\N{DIGIT ONE}", "a1"),
        ("\\N{NO SUCH NAME}", None),
        ("\\N", None),
        ("\\u12", None),
        ("\\u20ac", None),
        ("\\U0000004", None),
        (' "x" ', ' "x" '),
        ("\u00c3\u00a9\\q", "é\\q"),
        ("long \\303\\251 " * 5000, "long é " * 5000),
    ],
)
def test_repair(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "c string").select(repair_escaped_text(F.col("c")).alias("r")).first().r
    assert got == want


def test_repair_column_and_strict(spark):
    # Made-up escaped comments.
    df = spark.createDataFrame([("caf\\303\\251",), ('"plain"',), ("café",), (None,), ("",)], "c string")
    got = [r.r for r in df.select(repair_escaped_text(F.col("c")).alias("r")).collect()]
    assert got == ["café", "plain", None, None, ""]
    with pytest.raises(Exception):
        df.select(repair_escaped_text(F.col("c"), strict=True).alias("r")).collect()
