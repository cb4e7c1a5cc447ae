"""Distributed summaries of numeric columns: statistics, histograms, densities,
correlations, grouped counts and top-k.

Everything here is an aggregation that Spark runs partially on each partition
before the shuffle, so no column is ever brought to the driver or to a single
task. Several measures are summarised in one pass: the input is unpivoted to
``(label, x)`` rows once and every per-label figure is a grouped aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverlake.operators.quantiles import interpolated_quantiles

# Accuracy of the approximate quartiles in summaries: rank error at most n / 10000.
SUMMARY_ACCURACY = 10000
DENSITY_POINTS = 200
_SQRT_2PI = math.sqrt(2.0 * math.pi)


def unpivot_measures(df: DataFrame, columns: Sequence[str], label: str = "label") -> DataFrame:
    """``(label, x)`` rows, one per input row and measure, ``x`` widened to double."""
    pairs = [F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("x")) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def _finite(x: Column) -> Column:
    """Null for NaN, so that NaN counts as missing."""
    return F.when(~F.isnan(x), x)


# ---------------------------------------------------------------------------
# Summary statistics
# ---------------------------------------------------------------------------

def _summary_aggs(x: Column, accuracy: int) -> list[Column]:
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        q[0].alias("p25"),
        q[1].alias("p50"),
        q[2].alias("p75"),
        F.max(x).alias("max"),
    ]


SUMMARY_COLUMNS = ("n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def summary_stats(df: DataFrame, column: str | Column, accuracy: int = SUMMARY_ACCURACY) -> DataFrame:
    """One row: n, mean, sample stddev, min, approximate quartiles, max of the non-null values.

    Quartiles are within ``n / accuracy`` ranks of the exact ones. No rows in
    gives n = 0 and nulls. NaN sorts above every number.
    """
    x = (F.col(column) if isinstance(column, str) else column).cast("double")
    return df.agg(*_summary_aggs(x, accuracy))


def summary_stats_by_label(
    df: DataFrame, columns: Sequence[str], label: str = "label", accuracy: int = SUMMARY_ACCURACY
) -> DataFrame:
    """One row per measure in ``columns``, all computed in one scan and one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [a.alias(f"{name}_{i}") for a, name in zip(_summary_aggs(x, accuracy), SUMMARY_COLUMNS)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias(label), *[F.col(f"{name}_{i}").alias(name) for name in SUMMARY_COLUMNS])
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Histograms
# ---------------------------------------------------------------------------

def _bin_index(x: Column, lo: Column, step: Column, k: Column, r: Column) -> Column:
    """0-based bin of ``x`` among ``k`` equal bins starting at ``lo``.

    Bin edges are ``lo + i * step``; a value on an inner edge belongs to the
    upper bin and the maximum to the last bin. The first guess from the scaled
    offset is corrected against the actual edges, as rounding may put it one off.
    """
    guess = F.least(F.floor((x - lo) * (k.cast("double") / r)).cast("int"), k - 1)
    guess = F.greatest(guess, F.lit(0))
    below = x < guess.cast("double") * step + lo
    above = (x >= (guess + 1).cast("double") * step + lo) & (guess != k - 1)
    idx = F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)
    return F.when(r > 0, idx).otherwise(F.lit(0))


_ALL = "_measure"


def _histogram(
    long_df: DataFrame, label: str | None, params: DataFrame, constant_pad: float | None
) -> DataFrame:
    keys = [label or _ALL]
    # ``params`` has one row per measure (bounded by the number of measures),
    # so broadcasting it is safe however large the data grows.
    vals = long_df.join(F.broadcast(params), keys, "inner")
    binned = vals.select(*keys, _bin_index(F.col("x"), F.col("lo"), F.col("step"), F.col("k"), F.col("r")).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows"))
    pad = F.lit(constant_pad if constant_pad is not None else 0.0)
    edges = params.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"),
        "lo", "hi", "step", "k", "r",
    ).select(
        *keys,
        "bin",
        F.when(F.col("r") > 0, F.col("bin").cast("double") * F.col("step") + F.col("lo"))
        .when(F.col("bin") == 0, F.col("lo") - pad).otherwise(F.col("lo")).alias("lower"),
        F.when((F.col("r") > 0) & (F.col("bin") == F.col("k") - 1), F.col("hi"))
        .when(F.col("r") > 0, (F.col("bin") + 1).cast("double") * F.col("step") + F.col("lo"))
        .when(F.col("bin") == 0, F.col("hi") + pad).otherwise(F.col("hi")).alias("upper"),
    )
    shown = [label] if label else []
    out = edges.join(counts, keys + ["bin"], "left").select(
        *shown, F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return out.orderBy(*shown, "bin")


def _values(df: DataFrame, column: str | Sequence[str], label: str | None) -> DataFrame:
    """Non-null, non-NaN values as ``(label, x)``; a single column gets a constant label."""
    if label is None:
        if not isinstance(column, str):
            raise TypeError("several columns need a label column name")
        long_df = df.select(F.lit("x").alias(_ALL), F.col(column).cast("double").alias("x"))
    else:
        long_df = unpivot_measures(df, column, label)
    return long_df.where(F.col("x").isNotNull() & ~F.isnan("x"))


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Number of equal bins chosen from the data (NumPy's ``auto`` rule, same arithmetic).

    width = min(max(fd, sqrt_width / 2), sturges), with Freedman-Diaconis
    fd = 2 IQR n^(-1/3), sqrt_width = R / sqrt(n) and Sturges R / (log2 n + 1);
    the count is ceil(R / width), one bin for a constant column.
    """
    r = hi - lo
    if r <= 0:
        return 1
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    sqrt_half = r / np.sqrt(n) / 2.0
    sturges = r / (np.log2(n) + 1.0)
    width = min(max(fd, sqrt_half), sturges)
    return int(np.ceil(r / width))


def auto_histogram(df: DataFrame, column: str | Sequence[str], label: str | None = None) -> DataFrame:
    """Equal-width bins whose number is chosen from the data (see ``auto_bin_count``).

    Bins span [min, max], each half-open except the last, which is closed;
    empty bins are listed with 0 rows. A constant column gives one bin
    [min - 0.5, max + 0.5]; no values give no rows. With ``label`` set,
    ``column`` is a list of measures histogrammed separately, in shared passes.
    The quartiles behind the bin width are exact and linearly interpolated
    (``deliverlake.operators.quantiles``); only one small row per measure
    reaches the driver to size the bins.
    """
    vals = _values(df, column, label)
    key = label or _ALL
    stats = interpolated_quantiles(vals, key, [0.25, 0.75])
    rows = []
    for name, (n, lo, hi, (q1, q3)) in stats.items():
        k = auto_bin_count(n, lo, hi, q1, q3)
        rows.append((name, float(lo), float(hi), float(hi - lo), k, float(hi - lo) / k))
    params = df.sparkSession.createDataFrame(
        rows, f"`{key}` string, lo double, hi double, r double, k int, step double"
    )
    return _histogram(vals, label, params, constant_pad=0.5)


def fixed_histogram(df: DataFrame, column: str | Sequence[str], bins: int, label: str | None = None) -> DataFrame:
    """``bins`` equal-width bins on [min, max]; the last also holds max; empty bins give 0.

    A constant column puts every value in bin 0 and lists the others with 0 rows.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    vals = _values(df, column, label)
    keys = [label or _ALL]
    params = vals.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    params = params.select(
        *keys, "lo", "hi", (F.col("hi") - F.col("lo")).alias("r"), F.lit(bins).alias("k"),
    ).withColumn("step", F.col("r") / F.lit(float(bins)))
    return _histogram(vals, label, params, constant_pad=0.0)


def histogram_sql(values: str, bins: int | None = None, label: str | None = None) -> str:
    """Reference SQL (DuckDB) of the histograms above over ``values``: a query giving ``x``
    (and ``label`` when set). ``bins=None`` means the automatic bin count, with
    exact linearly interpolated quartiles."""
    keys = f"{label}, " if label else ""
    group = f"GROUP BY {label}" if label else ""
    join = f"USING ({label})" if label else "ON TRUE"
    if bins is None:
        k = (
            "CASE WHEN max(x) - min(x) = 0 THEN 1 ELSE CAST(ceil((max(x) - min(x)) / least(greatest("
            "2.0 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1.0 / 3.0), "
            "(max(x) - min(x)) / sqrt(count(*)) / 2.0), (max(x) - min(x)) / (log2(count(*)) + 1.0))) AS INTEGER) END"
        )
        pad = 0.5
    else:
        k = str(int(bins))
        pad = 0.0
    return f"""
WITH v AS (SELECT {keys}CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL AND NOT isnan(x)),
     s0 AS (SELECT {keys}min(x) AS lo, max(x) AS hi, max(x) - min(x) AS r, {k} AS k FROM v {group}),
     s AS (SELECT *, r / k AS step FROM s0),
     g AS (SELECT {keys}v.x, s.lo, s.r, s.k, s.step,
                  CASE WHEN s.r = 0 THEN 0
                       ELSE greatest(least(CAST(floor((v.x - s.lo) * (s.k / s.r)) AS INTEGER), s.k - 1), 0) END AS guess
           FROM v JOIN s {join}),
     b AS (SELECT {keys}CASE WHEN r = 0 THEN 0
                            WHEN x < guess * step + lo THEN guess - 1
                            WHEN x >= (guess + 1) * step + lo AND guess <> k - 1 THEN guess + 1
                            ELSE guess END AS bin
           FROM g),
     c AS (SELECT {keys}bin, count(*) AS rows FROM b GROUP BY {keys}bin),
     e AS (SELECT {keys}unnest(range(k)) AS bin, lo, hi, r, k, step FROM s)
SELECT {keys}CAST(e.bin AS INTEGER) AS bin,
       CASE WHEN r > 0 THEN e.bin * step + lo WHEN e.bin = 0 THEN lo - {pad} ELSE lo END AS lower,
       CASE WHEN r > 0 AND e.bin = k - 1 THEN hi WHEN r > 0 THEN (e.bin + 1) * step + lo
            WHEN e.bin = 0 THEN hi + {pad} ELSE hi END AS upper,
       coalesce(c.rows, 0) AS rows
FROM e LEFT JOIN c USING ({keys}bin)
"""


def density_sql(values: str, label: str | None = None, points: int = DENSITY_POINTS) -> str:
    """Reference SQL (DuckDB) of ``density_curve`` over ``values`` (a query giving ``x``)."""
    keys = f"{label}, " if label else ""
    group = f"GROUP BY {label}" if label else ""
    join = f"USING ({label})" if label else "ON TRUE"
    last = points - 1
    return f"""
WITH v AS (SELECT {keys}CAST(x AS DOUBLE) AS x FROM ({values}) WHERE x IS NOT NULL AND NOT isnan(x)),
     p AS (SELECT {keys}count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS s FROM v {group}
           HAVING count(*) >= 2 AND stddev_samp(x) > 0),
     g AS (SELECT {keys}i AS point, lo + i * (hi - lo) / {float(last)} AS gx, n, s * pow(n, -0.2) AS h
           FROM p, (SELECT unnest(range({points})) AS i))
SELECT {keys}CAST(point AS INTEGER) AS point, gx AS x,
       sum(exp(-0.5 * pow((gx - x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v {join}
GROUP BY {keys}point, gx, n, h
"""


# ---------------------------------------------------------------------------
# Kernel density
# ---------------------------------------------------------------------------

def density_curve(
    df: DataFrame, column: str | Sequence[str], label: str | None = None, points: int = DENSITY_POINTS
) -> DataFrame:
    """Gaussian kernel density at ``points`` even points on [min, max].

    Bandwidth h = s n^(-1/5) (Scott), s the sample standard deviation;
    density_j = sum_i phi((g_j - x_i) / h) / (n h). Fewer than two values or
    s = 0 give no rows. Equal values are grouped first and weighted by their
    count, so the kernel cost follows the number of distinct values; each
    partition then sums its kernels before the shuffle, which moves only
    ``points`` partial sums per partition.
    """
    vals = _values(df, column, label)
    keys = [label or _ALL]
    shown = [label] if label else []
    params = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.stddev_samp("x").alias("s"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    params = params.select(
        *keys, "n", "lo", "hi",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )
    weighted = vals.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("w"))
    joined = weighted.join(F.broadcast(params), keys, "inner")  # one params row per measure
    last = points - 1
    grid = F.sequence(F.lit(0), F.lit(last))
    kernels = F.transform(
        grid,
        lambda j: F.col("w")
        * F.exp(
            F.lit(-0.5)
            * F.pow(((F.col("lo") + j.cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(last))) - F.col("x")) / F.col("h"), 2)
        ),
    )
    contrib = joined.select(*keys, "n", "lo", "hi", "h", F.posexplode(kernels).alias("point", "k"))
    sums = contrib.groupBy(*keys, "point").agg(
        F.sum("k").alias("ksum"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
    )
    out = sums.select(
        *shown,
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point").cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(last))).alias("x"),
        (F.col("ksum") / (F.col("n").cast("double") * F.col("h") * F.lit(_SQRT_2PI))).alias("density"),
    )
    return out.orderBy(*shown, "point")


# ---------------------------------------------------------------------------
# Correlation
# ---------------------------------------------------------------------------

def correlation_matrix(
    df: DataFrame, columns: Sequence[str], left: str = "rating_a", right: str = "rating_b"
) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, in one aggregate.

    Each pair uses the rows where both values are present (NaN counts as
    missing). Fewer than two such rows, or a constant side, give null. The
    diagonal is 1 unless the measure is constant.
    """
    xs = {c: _finite(F.col(c).cast("double")) for c in columns}
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            sxy = F.regr_sxy(xs[b], xs[a])
            sxx = F.regr_sxx(xs[b], xs[a])
            syy = F.regr_syy(xs[b], xs[a])
            if i == j:
                corr = F.when(sxx > 0, F.lit(1.0))
            else:
                corr = F.try_divide(sxy, F.sqrt(sxx * syy))
                corr = F.when((sxx > 0) & (syy > 0), corr)
            aggs.append(corr.alias(f"c_{i}_{j}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = f"c_{min(i, j)}_{max(i, j)}"
            rows.append(F.struct(F.lit(a).alias(left), F.lit(b).alias(right), F.col(name).alias("correlation")))
    return wide.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Grouped counts, means, ordered series and top-k
# ---------------------------------------------------------------------------

def count_by(df: DataFrame, key: Column, key_name: str, count_name: str = "rows") -> DataFrame:
    """Rows per key value; a null key is its own group; absent keys are absent."""
    return df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, key: str, count_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` groups with the largest ``count_col``, ties by ascending key (null first).

    ``orderBy`` next to ``limit`` plans as a top-k per partition, never a full
    sort; the rank is numbered over the ``k`` survivors only.
    """
    order = [F.col(count_col).desc(), F.col(key).asc_nulls_first()]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, key, count_col).orderBy(rank_col)
