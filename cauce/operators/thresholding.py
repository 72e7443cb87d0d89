"""Minimum-error thresholding (Kittler and Illingworth, 1986) for many series
at once.

A series (an image, an audio clip) is first reduced to counts over unit bins
inside its own row; every later step works on (series, bin) rows with
windows partitioned by series, each bounded by the bin count.  Class
moments use exact integer sums Σn, Σn·z and Σn·z², so rounding to three
decimals acts on the exact values.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _row_counts(values, size: int) -> np.ndarray:
    """How often each bin 0..size−1 occurs in one array; nulls and other numbers are left out."""
    arr = np.asarray(values if values is not None else [], dtype=np.float64)
    arr = arr[~np.isnan(arr)].astype(np.int64)
    return np.bincount(arr[(arr >= 0) & (arr < size)], minlength=size)


def bincount_udf(size: int):
    """Per-row histogram: array of integer bins → ``size`` counts.  Few rows reach Python at once, so memory doesn't grow with their number."""
    @F.udf("array<long>", useArrow=False)
    def counts(values):
        return None if values is None else _row_counts(values, size).tolist()
    return counts


def bin_counts(df: DataFrame, key: str, bins_col: Column, size: int) -> DataFrame:
    """(key, z, n) for z = 0..size−1 from an array column of bin numbers, all
    bins present (zero counts included)."""
    hist = df.select(key, bincount_udf(size)(bins_col).alias("__h"))
    return hist.select(key, F.posexplode("__h").alias("z", "n"))


def _moment_cols(s0: Column, s1: Column, s2: Column, total: Column, digits: int = 3):
    """Rounded (P, mean, var) of a class from its integer sums."""
    d0, d1, d2 = s0.cast("decimal(38,0)"), s1.cast("decimal(38,0)"), s2.cast("decimal(38,0)")
    p = F.try_divide(s0.cast("double"), total.cast("double"))
    mean = F.when(s0 > 0, s1.cast("double") / s0.cast("double"))
    var = F.when(s0 > 0, (d2 * d0 - d1 * d1).cast("double") / F.pow(s0.cast("double"), 2))
    return F.bround(p, digits), F.bround(mean, digits), F.bround(var, digits)


def threshold_costs(bins: DataFrame, key: str) -> DataFrame:
    """(key, t, p1, mean1, var1, p2, mean2, var2, cost) for every bin t: class 1
    is z < t, class 2 is z > t (bin t in neither)."""
    order = Window.partitionBy(key).orderBy("z")
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    n = F.col("n").cast("long")
    z = F.col("z").cast("long")

    def sides(name: str, value: Column) -> list[Column]:
        before = F.coalesce(F.sum(value).over(below), F.lit(0))
        return [before.alias(f"a{name}"), (F.sum(value).over(whole) - before - value).alias(f"b{name}")]

    sums = bins.select(key, F.col("z").alias("t"), *sides("0", n), *sides("1", n * z), *sides("2", n * z * z),
                       F.sum(n).over(whole).alias("__N"))
    p1, m1, v1 = _moment_cols(F.col("a0"), F.col("a1"), F.col("a2"), F.col("__N"))
    p2, m2, v2 = _moment_cols(F.col("b0"), F.col("b1"), F.col("b2"), F.col("__N"))
    out = sums.select(key, F.col("t").cast("int").alias("t"), p1.alias("p1"), m1.alias("mean1"), v1.alias("var1"),
                      p2.alias("p2"), m2.alias("mean2"), v2.alias("var2"))
    defined = ((F.col("p1") > 0) & (F.col("p2") > 0) & (F.col("var1") > 0) & (F.col("var2") > 0))
    cost = (F.lit(1.0) + 2 * (F.col("p1") * F.log(F.sqrt("var1")) + F.col("p2") * F.log(F.sqrt("var2")))
            - 2 * (F.col("p1") * F.log("p1") + F.col("p2") * F.log("p2")))
    return out.withColumn("cost", F.when(defined, cost))


def optimal_threshold(costs: DataFrame, key: str, keys: DataFrame, limit: float = 100.0) -> DataFrame:
    """(key, threshold, cost): the lowest t with the minimal cost (compared at 9
    decimals) among defined costs below ``limit``; threshold 0 and a null
    cost for series without one.  ``keys`` lists every series."""
    best = (costs.where(F.col("cost").isNotNull() & (F.col("cost") < limit))
            .groupBy(key).agg(F.min_by(F.struct("t", "cost"), F.struct(F.round("cost", 9), F.col("t"))).alias("b")))
    return keys.join(best, key, "left").select(
        key, F.coalesce(F.col("b.t"), F.lit(0)).cast("int").alias("threshold"), F.col("b.cost").alias("cost"))


def _rounded(x: np.ndarray, digits: int = 3) -> np.ndarray:
    """Half-even rounding of the shortest decimal form, as Spark's ``bround`` does it."""
    scaled = x * 10**digits
    out = np.round(x, digits)
    for i in np.argwhere(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6):
        at = tuple(i)
        out[at] = float(Decimal(repr(float(x[at]))).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_EVEN))
    return out


def row_threshold(counts: np.ndarray, limit: float = 100.0) -> tuple[int, float | None]:
    """The threshold and cost that ``threshold_costs`` and ``optimal_threshold`` give for one row of bin counts."""
    z = np.arange(len(counts), dtype=np.int64)
    n = counts.astype(np.int64)
    # Beyond this many values the squared sums could pass 64 bits.
    exact = n.astype(object) if int(n.sum()) > 5_000_000 else n
    sums = [np.cumsum(exact * z**k) for k in range(3)]
    costs = np.ones(len(n))
    defined = np.ones(len(n), dtype=bool)
    for above in (False, True):
        s0, s1, s2 = [(s[-1] - s) if above else (s - exact * z**k) for k, s in enumerate(sums)]
        some = s0 > 0
        size = np.where(some, s0, 1).astype(np.float64)
        share = _rounded(s0.astype(np.float64) / max(float(sums[0][-1]), 1.0))
        spread = _rounded((s2 * s0 - s1 * s1).astype(np.float64) / size**2)
        ok = some & (share > 0) & (spread > 0)
        share, spread = np.where(ok, share, 1.0), np.where(ok, spread, 1.0)
        costs += 2 * share * np.log(np.sqrt(spread)) - 2 * share * np.log(share)
        defined &= ok
    defined &= costs < limit
    if not defined.any():
        return 0, None
    best = int(np.argmin(np.where(defined, np.round(costs, 9), np.inf)))
    return best, float(costs[best])


def threshold_udf(size: int):
    """Arrow-batched ``row_threshold`` of an array of bin numbers: a struct of threshold and cost.

    Every series is settled in its own row, without a shuffle."""
    @pandas_udf(T.StructType([T.StructField("threshold", T.IntegerType()), T.StructField("cost", T.DoubleType())]))
    def best(values: pd.Series) -> pd.DataFrame:
        found = []
        for v in values:
            found.append(row_threshold(_row_counts(v, size)))
        return pd.DataFrame(found, columns=["threshold", "cost"]).astype({"cost": "float64"})
    return best


def row_pieces(counts: np.ndarray, cuts: Sequence[int]) -> tuple[list, list, list, float | None]:
    """Shares, means and variances of the regions between the cuts, and how far normal pieces are from the counts.

    The cut bins are in no region.  Values are rounded half-even to three decimals; an empty region has no mean and
    variance.  The distance is −ln Σ_z √(q(z) p(z)), where p are the shares of the bins and q is share · N(z; mean, var)
    of the region that ends after z or starts at it.  It is null when a region that covers a bin lacks a positive share
    or variance.
    """
    z = np.arange(len(counts), dtype=np.int64)
    total = int(counts.sum())
    shares, means, spreads, overlap, whole = [], [], [], 0.0, total > 0
    for lo, hi in zip([-1, *cuts], [*cuts, len(counts)]):
        n, at = counts[lo + 1:hi].astype(np.int64), z[lo + 1:hi]
        s0, s1, s2 = (int((n * at**k).sum()) for k in range(3))
        share = float(_rounded(np.array([s0 / total]))[0]) if total else None
        mean, spread = (_rounded(np.array([s1 / s0, (s2 * s0 - s1 * s1) / float(s0) ** 2])).tolist()
                        if s0 else (None, None))
        shares.append(share)
        means.append(mean)
        spreads.append(spread)
        covered = slice(max(lo, 0), hi)
        if share and spread:
            q = share * np.exp(-(z[covered] - mean) ** 2 / (2 * spread)) / math.sqrt(2 * math.pi * spread)
            overlap += float(np.sqrt(q * counts[covered] / total).sum())
        elif len(z[covered]):
            whole = False
    return shares, means, spreads, -math.log(overlap) if whole and overlap > 0 else None


def threshold_fit_udf(size: int):
    """Arrow-batched optimal threshold of an array of bin numbers, and the distance of its two normal pieces."""
    @pandas_udf(T.StructType([T.StructField("threshold", T.IntegerType()), T.StructField("distance", T.DoubleType())]))
    def fit(values: pd.Series) -> pd.DataFrame:
        found = []
        for v in values:
            counts = _row_counts(v, size)
            threshold, _ = row_threshold(counts)
            found.append((threshold, row_pieces(counts, [threshold])[3]))
        return pd.DataFrame(found, columns=["threshold", "distance"]).astype({"distance": "float64"})
    return fit


def pieces_udf(size: int, cuts: Sequence[int]):
    """Arrow-batched ``row_pieces`` of an array of bin numbers at given cuts."""
    numbers = T.ArrayType(T.DoubleType())

    @pandas_udf(T.StructType([*[T.StructField(c, numbers) for c in ("p", "mean", "var")],
                              T.StructField("distance", T.DoubleType())]))
    def fit(values: pd.Series) -> pd.DataFrame:
        found = [row_pieces(_row_counts(v, size), cuts) for v in values]
        return pd.DataFrame(found, columns=["p", "mean", "var", "distance"]).astype({"distance": "float64"})
    return fit
