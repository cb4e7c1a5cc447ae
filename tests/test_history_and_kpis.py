"""Tables that grow from run to run: the catalogue's history and the daily figures."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from deliverlake.plans import kpis

DAY = dt.datetime(2026, 3, 1)
SCHEMA = "id string, timestamp timestamp, name string, capacity int, broker_time timestamp, kafka_partition int, kafka_offset bigint"


def made_up(rng, n):
    """Announcements of few restaurants at few times, from the broker or landed."""
    out = []
    for i in range(n):
        source = (DAY + dt.timedelta(hours=rng.randrange(3)), rng.randrange(2), i) if rng.random() < 0.6 else (None, None, None)
        out.append((rng.choice(["a", "b", "c", None]), rng.choice([None, *[DAY + dt.timedelta(days=d) for d in range(12)]]), f"name {rng.randrange(4)}", rng.randrange(3), *source))
    return out


def by_hand(rows):
    best = {}
    for r in rows:
        if r[0] is not None and r[1] is not None:
            rank = (r[4] is not None, r[4] or DAY, r[5] or 0, r[6] or 0, r[2], r[3])
            best[r[:2]] = max(best.get(r[:2], (rank,)), (rank,))
    out = []
    for (name, at), ((*_, value, capacity),) in best.items():
        out.append((name, at, value, capacity, min((t for i, t in best if i == name and t > at), default=None)))
    return sorted(out, key=str)


def test_days_are_replaced_and_never_doubled(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "kpis")
    days = lambda df: sorted(str(r) for r in df.withColumn("day", F.unix_date("day")).collect())
    whole = days(kpis.marketplace_daily_kpis(spark, tables_dir, folder))
    files = lambda: {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}
    before = files()
    assert days(kpis.marketplace_daily_kpis(spark, tables_dir, folder, since=dt.date(2026, 3, 20))) == whole
    kept = before & files()
    assert kept and kept != before
