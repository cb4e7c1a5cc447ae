"""Statistics operators against NumPy on small hand-built columns."""

import math

import numpy as np
import pytest

from deliverlake.operators.stats import (
    auto_histogram,
    correlation_matrix,
    density_curve,
    fixed_histogram,
    summary_stats,
    top_k,
)


def column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def numpy_auto_edges(x):
    x = np.asarray(x, dtype=float)
    n, r = x.size, x.max() - x.min()
    q1, q3 = np.percentile(x, [25, 75])
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(max(fd, r / math.sqrt(n) / 2.0), r / (math.log2(n) + 1.0))
    k = int(math.ceil(r / width))
    return np.histogram(x, bins=k, range=(x.min(), x.max()))


def test_summary_and_empty(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0, None]
    r = summary_stats(column(spark, vals), "x").first()
    arr = np.array([v for v in vals if v is not None])
    assert r.n == 5 and r.min == 1.0 and r.max == 10.0
    assert r.mean == pytest.approx(arr.mean()) and r.stddev == pytest.approx(arr.std(ddof=1))
    assert r.p50 == 2.0
    empty = summary_stats(column(spark, [None]), "x").first()
    assert empty.n == 0 and empty.mean is None and empty.p25 is None and empty.stddev is None


def test_auto_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.gamma(2.0, 10.0, 3000), 2).tolist()
    counts, edges = numpy_auto_edges(x)
    got = auto_histogram(column(spark, x + [None, float("nan")]), "x").collect()
    assert [g.rows for g in got] == counts.tolist()
    assert [g.lower for g in got] == pytest.approx(edges[:-1].tolist())
    assert got[-1].upper == max(x)


def test_histogram_constant_and_fixed(spark):
    one = auto_histogram(column(spark, [4.0, 4.0, 4.0]), "x").collect()
    assert [(r.bin, r.lower, r.upper, r.rows) for r in one] == [(0, 3.5, 4.5, 3)]
    x = [0.0, 1.0, 2.0, 2.5, 5.0, 10.0]
    counts, _ = np.histogram(x, bins=20, range=(0.0, 10.0))
    got = fixed_histogram(column(spark, x), "x", 20).collect()
    assert [r.rows for r in got] == counts.tolist() and len(got) == 20
    flat = fixed_histogram(column(spark, [2.0, 2.0]), "x", 20).collect()
    assert [r.rows for r in flat] == [2] + [0] * 19
    assert fixed_histogram(column(spark, [None]), "x", 20).count() == 0


def test_density_matches_brute_force(spark):
    x = [1.0, 2.0, 2.0, 3.5, 7.0, 7.25]
    got = density_curve(column(spark, x), "x").collect()
    arr = np.array(x)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    grid = np.linspace(arr.min(), arr.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - arr[None, :]) / h) ** 2).sum(axis=1) / (len(arr) * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert [g.density for g in got] == pytest.approx(want.tolist(), rel=1e-9)
    assert density_curve(column(spark, [5.0, 5.0]), "x").count() == 0
    assert density_curve(column(spark, [5.0]), "x").count() == 0


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (4.0, 4.0), (None, 9.0)], "a double, b double")
    got = {(r.rating_a, r.rating_b): r.correlation for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.785714, abs=1e-6) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0
    const = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "a double, b double")
    c = {(r.rating_a, r.rating_b): r.correlation for r in correlation_matrix(const, ["a", "b"]).collect()}
    assert c[("a", "b")] is None and c[("b", "b")] is None


def test_top_k_ties_and_null(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)], "k string, n bigint")
    got = [(r["rank"], r.k, r.n) for r in top_k(df, "k", "n", 3).collect()]
    assert got == [(1, "c", 9), (2, None, 5), (3, "a", 5)]
