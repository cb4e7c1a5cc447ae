"""Exact interpolated quantiles against NumPy on awkward columns."""

import numpy as np
import pytest

from deliverlake.operators.quantiles import interpolated_quantiles


def long_frame(spark, groups):
    rows = [(name, float(v)) for name, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "label string, x double")


def test_matches_numpy_on_hard_columns(spark):
    rng = np.random.default_rng(7)
    groups = {
        "ties": np.repeat([1.0, 2.0, 2.5, 4.0, 5.0], [400, 3000, 10, 2500, 90]),
        "outliers": np.concatenate([rng.normal(30, 10, 5000).round(2), [1.7e12, -3.0, 9e11]]),
        "one": np.array([42.0]),
        "two": np.array([1.0, 3.0]),
        "smooth": rng.gamma(2.0, 3.0, 20000),
    }
    probs = [0.25, 0.5, 0.75]
    got = interpolated_quantiles(long_frame(spark, groups), "label", probs)
    assert set(got) == set(groups)
    for name, vals in groups.items():
        n, lo, hi, qs = got[name]
        assert n == len(vals) and lo == vals.min() and hi == vals.max()
        assert qs == pytest.approx(np.percentile(vals, [25, 50, 75]).tolist(), rel=1e-12, abs=1e-12)


def test_no_values(spark):
    empty = spark.createDataFrame([], "label string, x double")
    assert interpolated_quantiles(empty, "label", [0.25, 0.75]) == {}
