"""Merging into tables that stand from an earlier run, and files that read back as written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverlake.operators.merge import publish, publish_buckets, read_current, touched_buckets, write_snapshot
from deliverlake.plans import broker, orders
from deliverlake.plans.exports import export_csv
from deliverlake.sources.broker import RECORD_SCHEMA
from deliverlake.streaming.live import topic_payload_text

T0 = dt.datetime(2026, 3, 30, 12, 0)


@pytest.mark.parametrize(
    "merge",
    [ broker.restaurant_live_status],
)
def test_a_second_run_on_the_same_input_changes_nothing(spark, tables_dir, tmp_path, merge):
    out = str(tmp_path / "table")
    first, second = merge(spark, tables_dir, out), merge(spark, tables_dir, out)
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).count() == 0


def write_status(spark, folder, offset, hour, capacity):
    body = f'{{"timestamp":"2026-03-30T{hour}:00:00Z","restaurantId":"r1","capacity":{capacity}}}'.encode()  # made up
    rows = [("restaurant_status_events", 0, offset, None, body, T0)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def test_an_older_status_changes_only_the_number_of_updates(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_status(spark, root, 40_000, 13, 8)
    assert [tuple(r)[2:] for r in broker.restaurant_live_status(spark, root, out).collect()] == [(8, None, 1)]
    write_status(spark, root, 0, 11, 5)
    assert [tuple(r)[2:] for r in broker.restaurant_live_status(spark, root, out).collect()] == [(8, None, 2)]
    write_status(spark, root, 40_001, 14, 3)
    assert [tuple(r)[2:] for r in broker.restaurant_live_status(spark, root, out).collect()] == [(3, None, 3)]


def test_offset_sets_hold_exactly_their_records(spark):
    held = [0, 1, 7, 8, 32_767, 32_768, 32_769, 5_000_000_000]
    others = [2, 9, 32_766, 32_770, 4_999_999_999]
    schema = "topic string, kafka_partition int, kafka_offset bigint"
    sets = broker.offset_sets(spark.createDataFrame([("t", 0, o) for o in held], schema))
    asked = spark.createDataFrame([("t", 0, o) for o in held + others] + [("t", 1, 0)], schema)
    left = broker.not_in_sets(asked, sets).collect()
    assert sorted((r.kafka_partition, r.kafka_offset) for r in left) == sorted([(0, o) for o in others] + [(1, 0)])


def test_an_unfinished_merge_is_not_seen(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_current(spark, table, "rows") is None
    publish(spark, table, {"rows": spark.range(3)}, "id")
    write_snapshot(spark.range(9), f"{table}/snapshot-2/rows")  # ended before it was marked complete
    assert read_current(spark, table, "rows").count() == 3
    publish(spark, table, {"rows": spark.range(4)}, "id")
    assert read_current(spark, table, "rows").count() == 4


def merge_numbers(spark, table, rows):
    """Keep the greatest ``n`` of every ``id``."""
    incoming = spark.createDataFrame(rows, "id long, n long")
    buckets = touched_buckets(table, incoming.select("id"), bucket_rows=20)
    standing = read_current(spark, table, "rows", buckets)
    both = incoming if standing is None else standing.unionByName(incoming)
    return publish_buckets(spark, table, {"rows": both.groupBy("id").agg(F.max("n").alias("n"))}, "id", buckets)["rows"]


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = str(tmp_path / "table")
    files = lambda df: {f for f in df.inputFiles()}
    first = merge_numbers(spark, table, [(i, 0) for i in range(1000)])
    assert first.count() == 1000 and len(files(first)) == 50
    second = merge_numbers(spark, table, [(7, 5), (8, -1), (5000, 1)])
    assert {(r.id, r.n) for r in second.collect()} == {(i, 5 if i == 7 else 0) for i in range(1000)} | {(5000, 1)}
    assert 1 <= len(files(second) - files(first)) <= 3 and len(files(first) - files(second)) <= 3
    (tmp_path / "table" / "snapshot-2" / "_COMPLETE").unlink()  # as if the second merge had not ended
    third = merge_numbers(spark, table, [(9, 9)])
    assert {r.id for r in third.where("n != 0").collect()} == {9} and third.count() == 1000


def test_a_table_without_buckets_gets_them(spark, tmp_path):
    table = str(tmp_path / "table")
    publish(spark, table, {"rows": spark.range(100).withColumn("n", F.lit(3).cast("long"))}, "id")
    got = merge_numbers(spark, table, [(1, 4), (None, 1)])
    assert got.count() == 101 and got.where("id = 1").first().n == 4
    assert merge_numbers(spark, str(tmp_path / "empty"), []).count() == 0


def test_csv_tells_nulls_from_text_that_looks_like_them(spark, tmp_path):
    texts = [None, "", "N", "\\N", "\\\\N", "a\\N", "\\N\n", " \\N"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    df = df.select("*", *[F.lit(1).alias(c) for c in ("year", "month", "day", "hour")])
    back = {r.i: r.t for r in export_csv(df, str(tmp_path / "csv")).collect()}
    assert back == dict(enumerate(texts))


def test_payloads_start_at_the_earliest_or_latest_record(spark, tmp_path):
    root = str(tmp_path / "in")
    write_status(spark, root, 1, 13, 8)
    read = lambda position: topic_payload_text(spark, root, str(tmp_path / position), position).count()
    # A folder of captures is read as a glob of its files.
    assert read("earliest") == 1 and read("latest") == 0
    with pytest.raises(ValueError):
        topic_payload_text(spark, root, str(tmp_path / "x"), "yesterday")


def test_item_lists(spark):
    # Made-up lists: text, items as strings (None: no such list), number of elements.
    cases = [
        ('["a","b"]', ["a", "b"], 2),
        (' [ "a\\"],[" , null ] ', ['a"],[', None], 2),
        ("[]", [], 0),
        ("[1,2]", None, 2),
        ("[true]", None, 1),
        ('[["a"]]', None, 1),
        ('["a"] x', None, None),
        ("['a']", None, None),
        ('{"a":1}', None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, itemIds string")
    got = df.select("i", orders.text_items().alias("items"), F.size(orders.item_list()).alias("n")).orderBy("i").collect()
    assert [(r["items"], r["n"] if r["n"] != -1 else None) for r in got] == [c[1:] for c in cases]
