"""Summary statistics and learning queries on the test tables, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverlake.ml.delivery_minutes_model import delivery_minutes_model
from deliverlake.ml.delivery_zone_clusters import delivery_zone_clusters
from deliverlake.plans import orders, reviews


def check_summary(row, values):
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    assert row.n == n and row.min == vals[0] and row.max == vals[-1]
    assert row.mean == pytest.approx(vals.mean(), rel=1e-9)
    assert row.stddev == pytest.approx(vals.std(ddof=1), rel=1e-9)
    slack = 0.0001 * n + 1
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        target = math.ceil(q * n)
        ranks = np.nonzero(vals == v)[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= slack


def test_rating_stats(spark, tables_dir):
    r = reviews.load_reviews(spark, tables_dir)
    got = {row.rating: row for row in reviews.review_rating_stats(spark, tables_dir).collect()}
    assert list(got) == list(reviews.RATINGS)
    for name in reviews.RATINGS:
        vals = [float(x[0]) for x in r.where(F.col(name).isNotNull()).select(name).collect()]
        check_summary(got[name], vals)


def test_zone_clusters_cover_orders(spark, tables_dir):
    zones = delivery_zone_clusters(spark, tables_dir, k=5).collect()
    assert [z.zone for z in zones] == list(range(5))
    assert all(z.orders > 0 and z.mean_km >= 0 and z.p90_km >= 0 for z in zones)
    assert all(-90 <= z.center_lat <= 90 and -180 <= z.center_lon <= 180 for z in zones)


def test_minutes_model_reports_held_out_metrics(spark, tables_dir):
    rows = {r.predictor: r for r in delivery_minutes_model(spark, tables_dir).collect()}
    assert set(rows) == {"model", "mean_baseline", "median_baseline"}
    m, b = rows["model"], rows["mean_baseline"]
    assert m.test_rows > 0 and m.train_rows > m.test_rows
    assert m.mae < b.mae and m.median_error < b.median_error
    # Nothing in the tables sets slow deliveries apart, so the best constant is matched, not beaten.
    assert m.median_error < 1.1 * rows["median_baseline"].median_error
