"""Exact order statistics of large columns without sorting or collecting them.

An exact quantile needs the values at given ranks. Sorting a column (or
holding one counter per distinct value, as Spark's ``percentile`` does)
costs a shuffle of the whole column or memory that grows with the data.
Here each rank is found by narrowing a value bracket:

1. one aggregate gives n, min, max and approximate quantiles just below and
   above each target (``percentile_approx``: rank error at most n / 10000),
   an initial bracket that holds the target;
2. each refinement pass is one distributed aggregate: values below the
   bracket are counted, values inside are counted in ``buckets`` equal-width
   buckets (with each bucket's smallest and largest value); the bucket that
   holds the target rank becomes the new bracket, until it holds a single
   distinct value.

The driver only ever sees ``buckets`` rows per target, whatever the size of
the data; realistic columns resolve in one or two passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000
BUCKETS = 4096
MAX_PASSES = 64


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation in the form NumPy uses, exact at both ends."""
    return b - (b - a) * (1.0 - t) if t >= 0.5 else a + (b - a) * t


def interpolated_quantiles(
    values: DataFrame, label: str, probabilities: Sequence[float], buckets: int = BUCKETS
) -> dict[str, tuple[int, float, float, list[float]]]:
    """Per label: (n, min, max, quantiles) over ``values`` (columns ``label``, ``x``).

    Quantiles are exact and interpolated linearly at position p (n - 1) of the
    sorted values. Values must be non-null and not NaN.
    """
    spark: SparkSession = values.sparkSession
    eps = 3.0 / APPROX_ACCURACY
    around = []
    for p in probabilities:
        around += [max(0.0, p - eps), min(1.0, p + eps)]
    approx = F.percentile_approx("x", around, APPROX_ACCURACY) if around else F.lit(None)
    stats = values.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), approx.alias("q")
    ).collect()

    # targets: (label, rank) -> [lo, hi]; the answer per rank once resolved
    brackets: dict[tuple[str, int], list[float]] = {}
    meta = {}
    for r in stats:
        n = int(r["n"])
        meta[r[label]] = (n, r["lo"], r["hi"])
        for i, p in enumerate(probabilities):
            pos = p * (n - 1)
            for rank in {math.floor(pos), math.ceil(pos)}:
                lo, hi = r["q"][2 * i], r["q"][2 * i + 1]
                brackets[(r[label], rank)] = [min(lo, hi), max(lo, hi)]
    found = _resolve(spark, values, label, brackets, meta, buckets)

    out = {}
    for name, (n, lo, hi) in meta.items():
        qs = []
        for p in probabilities:
            pos = p * (n - 1)
            a, b = found[(name, math.floor(pos))], found[(name, math.ceil(pos))]
            qs.append(_lerp(a, b, pos - math.floor(pos)))
        out[name] = (n, lo, hi, qs)
    return out


def _resolve(spark, values, label, brackets, meta, buckets):
    found: dict[tuple[str, int], float] = {}
    pending = dict(brackets)
    x = F.col("x")
    for _ in range(MAX_PASSES):
        if not pending:
            return found
        # Targets sharing a bracket (the floor and ceiling rank of one
        # quantile, usually) share one probe; bounds enter the plan as literals.
        probes = sorted({(k[0], float(b[0]), float(b[1])) for k, b in pending.items()})
        entries = []
        for pid, (name, lo, hi) in enumerate(probes):
            width = (hi - lo) / buckets
            if hi == lo:
                inside = F.lit(0)
            else:
                inside = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(buckets - 1))
            bucket = F.when(x < F.lit(lo), F.lit(-1)).otherwise(inside)
            hit = (F.col(label) == F.lit(name)) & (x <= F.lit(hi))
            entries.append(F.when(hit, F.struct(F.lit(pid).alias("pid"), bucket.alias("b"))))
        probed = values.select(F.explode(F.array(*entries)).alias("e"), "x").where(F.col("e").isNotNull())
        counts = (
            probed.groupBy(F.col("e.pid").alias("pid"), F.col("e.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("mn"), F.max("x").alias("mx"))
            .collect()
        )
        per: dict[int, list] = {}
        for r in counts:
            per.setdefault(r["pid"], []).append(r)
        probe_of = {p: i for i, p in enumerate(probes)}
        nxt = {}
        for key, (lo, hi) in pending.items():
            name, rank = key
            n, lo_all, hi_all = meta[name]
            parts = sorted(per.get(probe_of[(name, float(lo), float(hi))], []), key=lambda r: r["b"])
            seen = 0
            hit = None
            for r in parts:
                if r["b"] == -1:
                    seen += r["c"]
                    continue
                if seen <= rank < seen + r["c"]:
                    hit = r
                    break
                seen += r["c"]
            if hit is None:
                # The approximate bracket missed (tiny inputs): widen to the full range.
                nxt[key] = [lo_all, hi_all]
            elif hit["mn"] == hit["mx"]:
                found[key] = hit["mn"]
            else:
                nxt[key] = [hit["mn"], hit["mx"]]
        pending = nxt
    raise RuntimeError("exact quantiles did not converge")
