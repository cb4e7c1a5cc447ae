"""Compaction of landed tables: nothing lost or doubled, whatever happens around it."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deliverlake.sources.broker import RECORD_SCHEMA, captured_stream
from deliverlake.sources.landed import read_table
from deliverlake.streaming import compaction
from deliverlake.streaming.landing import WRITERS_PER_HOUR, LandingLayout, compact_topics, landed_schema, read_landed, start_landing, supervise

TOPIC = "order_cancellation_events"
NOON = dt.datetime(2026, 3, 30, 12, 5)


@pytest.fixture
def landing(spark, tmp_path):
    """Lands made-up cancellations, one file an hour for each call."""
    layout, capture = LandingLayout(str(tmp_path / "events"), str(tmp_path / "cp")), str(tmp_path / "capture")
    offsets = iter(range(1000))

    def land(*hours):
        rows = []
        for hour in hours:
            n = next(offsets)
            payload = None if hour is None else f'{{"timestamp":"2026-03-30T{hour:02d}:00:00Z","orderId":"o{n % 7}"}}'.encode()
            rows.append((TOPIC, 0, n, None, payload, NOON))
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(capture)
        q = start_landing(captured_stream(spark, capture), TOPIC, layout.table(TOPIC), layout.checkpoint(TOPIC), available_now=True)
        supervise(spark, {TOPIC: q}, timeout_s=300)

    rows = lambda: Counter(map(str, read_landed(spark, layout.table(TOPIC), TOPIC).collect()))
    plain = lambda: Counter(map(str, spark.read.schema(landed_schema(TOPIC)).parquet(layout.table(TOPIC)).collect()))
    files = lambda: {r.hour: r.files for r in compaction.files_by_hour([(TOPIC, read_landed(spark, layout.table(TOPIC), TOPIC))]).collect()}
    return layout, land, rows, plain, files


def test_hours_end_up_in_one_file_and_landing_goes_on(spark, landing):
    layout, land, rows, plain, files = landing
    land(1, 1, 2, None)
    land(1, 2, None, 3)
    assert all(files()[h] > 1 for h in (1, 2, None))
    before = compaction._files(spark, layout.table(TOPIC)).count()
    assert compact_topics(spark, layout, [TOPIC]) == {TOPIC: 3}
    assert rows() == plain() and files() == {1: 1, 2: 1, 3: 1, None: 1}
    assert compact_topics(spark, layout, [TOPIC]) == {TOPIC: 0}

    land(1, 4)  # one row late for an hour already compacted
    assert rows() == plain() and sum(rows().values()) == 10 and files() == {1: 2, 2: 1, 3: 1, 4: 1, None: 1}
    assert compact_topics(spark, layout, [TOPIC]) == {TOPIC: 1}
    assert rows() == plain() and set(files().values()) == {1}
    assert Counter(map(str, read_table(spark, layout.output_root, TOPIC).select(*landed_schema(TOPIC).names).collect())) == plain()
    hour = read_landed(spark, layout.table(TOPIC), TOPIC).where("hour = 1")
    assert hour.count() == 4 and hour.where(F.col("timestamp").isNull()).isEmpty()
    assert compaction.merged_files(spark, layout.table(TOPIC)).count() == before  # all but hour 3's, and the late row's


def test_a_compaction_that_breaks_off_changes_nothing(spark, landing, monkeypatch):
    layout, land, rows, plain, files = landing
    land(1, 2)
    land(1, 2)
    marker = compaction.create_marker

    def fail(spark, path):
        if path.endswith(compaction.COMPLETE):
            raise OSError("made up for the test")
        marker(spark, path)

    monkeypatch.setattr(compaction, "create_marker", fail)
    with pytest.raises(OSError):
        compact_topics(spark, layout, [TOPIC])
    assert rows() == plain() and files() == {1: 2, 2: 2}
    land(1)
    monkeypatch.setattr(compaction, "create_marker", marker)
    assert compact_topics(spark, layout, [TOPIC]) == {TOPIC: 2}
    assert rows() == plain() and sum(rows().values()) == 5 and files() == {1: 1, 2: 1}


def test_large_hours_keep_several_files(spark, landing):
    layout, land, rows, plain, files = landing
    for _ in range(4):
        land(*[5] * 20)
    schema = landed_schema(TOPIC)
    size = compaction._files(spark, layout.table(TOPIC)).agg(F.sum("length")).first()[0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # would join parts as small as these
    try:
        assert compaction.compact_table(spark, layout.table(TOPIC), schema, size // 6) == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows() == plain() and 1 < files()[5] <= 7
    assert compaction.compact_table(spark, layout.table(TOPIC), schema, size // 6) == 0


def test_an_hour_is_landed_in_few_files(spark, landing):
    layout, land, rows, plain, files = landing
    land(*[5] * 60, 6)
    assert files()[5] <= WRITERS_PER_HOUR and files()[6] == 1 and sum(rows().values()) == 61
