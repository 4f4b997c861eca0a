"""Quantiles of a numeric column without collecting its rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of distinct values whose (value, count) pairs are brought to the driver.
MAX_DISTINCT_VALUES = 1_000_000


def _interpolate(lower: float, higher: float, position: float) -> float:
    lo, hi = math.floor(position), math.ceil(position)
    if lo == hi:
        return lower
    return (hi - position) * lower + (position - lo) * higher


def exact_quantile(df: DataFrame, col: str, q: float, max_distinct: int = MAX_DISTINCT_VALUES,
                   accuracy: int = 10_000) -> float | None:
    """The ``q`` quantile of ``col``, interpolating linearly between order statistics.

    Values are counted per distinct value (partially aggregated before the
    shuffle).  While the candidate range holds more than ``max_distinct``
    distinct values it is narrowed: a mergeable quantile sketch proposes bounds
    around the target ranks, exact counts confirm that the ranks lie inside, and
    the next pass reads only that range.  The final (value, count) pairs, at most
    ``max_distinct`` of them, are walked in order.  Nothing scales with the rows
    in any one task.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _select(values, q, max_distinct, accuracy)
    finally:
        values.unpersist()


def _select(values: DataFrame, q: float, max_distinct: int, accuracy: int) -> float | None:
    n = values.count()
    if n == 0:
        return None
    position = q * (n - 1)
    lo_rank, hi_rank = math.floor(position), min(math.ceil(position), n - 1)
    window, offset, size = values, 0, n
    eps = 2.0 / accuracy
    while True:
        counts = window.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        if size <= max_distinct or counts.count() <= max_distinct:
            # At most max_distinct (value, count) pairs: a proven bound.
            pairs = counts.collect()
            v = np.array([r["v"] for r in pairs], dtype=float)
            c = np.array([r["n"] for r in pairs], dtype=np.int64)
            order = np.argsort(v, kind="stable")
            v, ends = v[order], offset + np.cumsum(c[order])
            lower = float(v[np.searchsorted(ends, lo_rank, side="right")])
            higher = float(v[np.searchsorted(ends, hi_rank, side="right")])
            return _interpolate(lower, higher, position)
        r_lo = (lo_rank - offset) / max(size - 1, 1)
        r_hi = (hi_rank - offset) / max(size - 1, 1)
        bounds = window.agg(
            F.percentile_approx("v", F.array(F.lit(max(0.0, r_lo - eps)), F.lit(min(1.0, r_hi + eps))), F.lit(accuracy))
        ).first()[0]
        low, high = float(bounds[0]), float(bounds[1])
        stats = window.agg(
            F.count_if(F.col("v") < F.lit(low)).alias("below"),
            F.count_if(F.col("v").between(low, high)).alias("inside"),
        ).first()
        below, inside = int(stats["below"]), int(stats["inside"])
        if offset + below > lo_rank or offset + below + inside <= hi_rank or inside >= size:
            eps *= 4
            if eps >= 1.0:
                raise RuntimeError("quantile range could not be narrowed")
            continue
        window = window.where(F.col("v").between(low, high))
        offset += below
        size = inside


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> float | None:
    """An approximate ``q`` quantile whose rank error is at most ``1 / accuracy``.

    Spark's mergeable quantile sketch keeps memory bounded by ``accuracy``.
    """
    row = df.agg(F.percentile_approx(F.col(col), F.lit(q), F.lit(accuracy)).alias("q")).first()
    return None if row is None else row["q"]
