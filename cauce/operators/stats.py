"""Distribution profiles and hypothesis tests as aggregate plans.

Each statistic is computed from per-group sums or moments in one partial
aggregate (map-side combine), and the test statistics are then finished on
those few rows.  Only order-dependent statistics (empirical distributions,
quantiles) use the range-bucketed prefix sums of ``ordering``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions import special
from cauce.operators.histograms import equal_bin, histogram_fixed, value_ranges
from cauce.operators.ordering import cumulative_sums, interpolated_quantiles


def _g(group):
    return [group] if isinstance(group, str) else list(group)


def sample_skewness(df: DataFrame, x: str, group: Sequence[str] = ()) -> DataFrame:
    """(group…, n, mean, skewness) with skewness = (Σ(x − m)³ / n) ÷ s³, s the
    sample deviation; null when n < 2 or s = 0."""
    group = _g(group)
    agg = df.where(F.col(x).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(x).cast("double")).alias("mean"),
        F.skewness(F.col(x).cast("double")).alias("__g1"), F.stddev_samp(F.col(x).cast("double")).alias("__s"))
    n = F.col("n").cast("double")
    skew = F.col("__g1") * F.pow((n - 1) / n, 1.5)
    return agg.select(*group, "n", "mean",
                      F.when((F.col("n") >= 2) & (F.col("__s") > 0), skew).alias("skewness"))


def jarque_bera(df: DataFrame, x: str, group: Sequence[str] = ()) -> DataFrame:
    """(group…, n, skew, excess_kurtosis, jb, p_value) from population moments;
    p = exp(−jb / 2), the chi-squared(2) tail."""
    group = _g(group)
    v = F.col(x).cast("double")
    agg = df.where(F.col(x).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.skewness(v).alias("__s"), F.kurtosis(v).alias("__k"),
        F.var_pop(v).alias("__m2"))
    ok = F.col("__m2") > 0
    s = F.when(ok, F.col("__s"))
    k = F.when(ok, F.col("__k"))
    jb = F.col("n") / 6.0 * (s * s + k * k / 4.0)
    return agg.select(*group, "n", s.alias("skew"), k.alias("excess_kurtosis"), jb.alias("jb"),
                      F.exp(-jb / 2.0).alias("p_value"))


def empirical_cdf(df: DataFrame, x: str, group: Sequence[str] = (), buckets: int | None = 64) -> DataFrame:
    """(group…, x, n, cum_share): rows per distinct value and the share of the
    group's rows at or below it."""
    group = _g(group)
    counts = df.where(F.col(x).isNotNull()).groupBy(*group, x).agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_sums(counts, x, ["n"], group, buckets=buckets)
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    totals = counts.groupBy(*group).agg(F.sum("n").alias("__tot"))
    joined = cum.join(totals, group) if group else cum.crossJoin(F.broadcast(totals))
    return joined.select(*group, x, "n", (F.col("cum_n") / F.col("__tot")).alias("cum_share"))


def ks_two_sample(a: DataFrame, b: DataFrame, x: str, buckets: int | None = 64) -> DataFrame:
    """One row (n_a, n_b, d, p_value): d the largest gap between the two
    empirical distribution functions, p from the asymptotic Kolmogorov law."""
    ca = a.where(F.col(x).isNotNull()).groupBy(x).agg(F.count(F.lit(1)).alias("na"))
    cb = b.where(F.col(x).isNotNull()).groupBy(x).agg(F.count(F.lit(1)).alias("nb"))
    both = ca.join(cb, x, "full").fillna(0, ["na", "nb"])
    cum = cumulative_sums(both, x, ["na", "nb"], buckets=buckets)
    sizes = both.agg(F.sum("na").alias("n_a"), F.sum("nb").alias("n_b"))
    gaps = cum.crossJoin(F.broadcast(sizes)).agg(
        F.max(F.abs(F.col("cum_na") / F.col("n_a") - F.col("cum_nb") / F.col("n_b"))).alias("d"))
    out = sizes.crossJoin(gaps)
    usable = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    n_a, n_b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    lam = F.sqrt(n_a * n_b / (n_a + n_b)) * F.col("d")
    return out.select(F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
                      F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
                      F.when(usable, F.col("d")).alias("d"),
                      F.when(usable, special.kolmogorov_sf(lam)).alias("p_value"))


def describe_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per named expression: n non-missing, mean, sample deviation
    (null for n < 2), min and max, all doubles, in one aggregate pass."""
    aggs = []
    for name, expr in columns.items():
        v = expr.cast("double")
        aggs += [F.count(v).alias(f"{name}__n"), F.avg(v).alias(f"{name}__mean"),
                 F.stddev_samp(v).alias(f"{name}__sd"), F.min(v).alias(f"{name}__min"),
                 F.max(v).alias(f"{name}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column"), F.col(f"{name}__n").alias("n"),
                     F.col(f"{name}__mean").alias("mean"),
                     F.when(F.col(f"{name}__n") >= 2, F.col(f"{name}__sd")).alias("stddev"),
                     F.col(f"{name}__min").alias("min"), F.col(f"{name}__max").alias("max"))
            for name in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, diagonal included; null when
    either column is constant.  One aggregate of all pairwise correlations."""
    cols = list(columns)
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"sd__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r__{a}__{b}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col(f"sd__{a}") > 0) & (F.col(f"sd__{b}") > 0)
            if i == j:
                r = F.lit(1.0)
            else:
                lo, hi = (a, b) if i < j else (b, a)
                r = F.col(f"r__{lo}__{hi}")
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def feature_trends(df: DataFrame, target: Column, features: dict[str, Column]) -> DataFrame:
    """(feature, n, slope, intercept, r2): one least-squares line of the target
    on each feature over rows where both are present, in one aggregate."""
    y = target.cast("double")
    aggs = []
    for name, expr in features.items():
        x = expr.cast("double")
        aggs += [F.regr_count(y, x).alias(f"{name}__n"), F.regr_slope(y, x).alias(f"{name}__slope"),
                 F.regr_intercept(y, x).alias(f"{name}__icpt"), F.corr(y, x).alias(f"{name}__r"),
                 F.regr_sxx(y, x).alias(f"{name}__sxx")]
    wide = df.agg(*aggs)
    rows = []
    for name in features:
        ok = F.col(f"{name}__sxx") > 0
        rows.append(F.struct(F.lit(name).alias("feature"), F.col(f"{name}__n").alias("n"),
                             F.when(ok, F.col(f"{name}__slope")).alias("slope"),
                             F.when(ok, F.col(f"{name}__icpt")).alias("intercept"),
                             F.when(ok & ~F.isnan(F.col(f"{name}__r")), F.pow(F.col(f"{name}__r"), 2)).alias("r2")))
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def box_summary(df: DataFrame, x: str, group: Sequence[str] = (), buckets: int | None = 64) -> DataFrame:
    """(group…, n, q1, median, q3, whisker_lo, whisker_hi, outliers) with
    interpolated quartiles, whiskers at the most extreme values within
    1.5 IQR, and the count of values outside those fences."""
    group = _g(group)
    data = df.where(F.col(x).isNotNull())
    q = interpolated_quantiles(data, x, {"q1": 0.25, "median": 0.5, "q3": 0.75}, group, buckets)
    fences = q.select(*group, "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__lo_f"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__hi_f"))
    if group:
        from cauce.session import small_side

        fences = small_side(fences)
    joined = data.join(fences, group) if group else data.crossJoin(F.broadcast(fences))
    v = F.col(x).cast("double")
    stats = joined.groupBy(*group).agg(
        F.min(F.when(v >= F.col("__lo_f"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("__hi_f"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("__lo_f")) | (v > F.col("__hi_f"))).alias("outliers"))
    out = fences.join(stats, group) if group else fences.crossJoin(stats)
    return out.select(*group, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def bartlett_test(df: DataFrame, x: str, group: str) -> DataFrame:
    """One row (k, n, statistic, p_value) for equal variances across groups of
    at least two rows; nulls when k < 2 or a group variance is 0."""
    v = F.col(x).cast("double")
    per = (df.where(F.col(x).isNotNull() & F.col(group).isNotNull()).groupBy(group)
           .agg(F.count(F.lit(1)).alias("ni"), F.var_samp(v).alias("s2")).where(F.col("ni") >= 2))
    tot = per.agg(F.count(F.lit(1)).cast("int").alias("k"), F.sum("ni").alias("n"),
                  F.sum((F.col("ni") - 1) * F.col("s2")).alias("pooled_ss"),
                  F.sum(F.when(F.col("s2") > 0, (F.col("ni") - 1) * F.log(F.col("s2")))).alias("sum_log"),
                  F.sum(F.lit(1.0) / (F.col("ni") - 1)).alias("sum_inv"),
                  F.count_if(F.col("s2") <= 0).alias("zeros"))
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    sp2 = F.col("pooled_ss") / (n - k)
    stat = ((n - k) * F.log(sp2) - F.col("sum_log")) / (
        F.lit(1.0) + (F.col("sum_inv") - F.lit(1.0) / (n - k)) / (F.lit(3.0) * (k - 1)))
    ok = (F.col("k") >= 2) & (F.col("zeros") == 0) & (n > k)
    stat = F.when(ok, stat)
    return tot.select(F.col("k"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      stat.alias("statistic"), special.chi2_sf(stat, k - 1).alias("p_value"))


def anova_oneway(df: DataFrame, x: str, group: str) -> DataFrame:
    """One row (k, n, f, p_value) of the one-way analysis of variance; nulls
    when k < 2, N ≤ k or the within mean square is 0."""
    v = F.col(x).cast("double")
    data = df.where(F.col(x).isNotNull() & F.col(group).isNotNull())
    per = data.groupBy(group).agg(F.count(F.lit(1)).alias("ni"), F.avg(v).alias("mi"),
                                  F.var_pop(v).alias("vi"))
    tot = per.agg(F.count(F.lit(1)).cast("int").alias("k"), F.sum("ni").alias("n"),
                  (F.sum(F.col("ni") * F.col("mi")) / F.sum("ni")).alias("grand"),
                  F.sum(F.col("ni") * F.col("vi")).alias("within_ss"))
    between = per.crossJoin(F.broadcast(tot)).agg(
        F.sum(F.col("ni") * F.pow(F.col("mi") - F.col("grand"), 2)).alias("between_ss"))
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    within_ms = F.col("within_ss") / (n - k)
    f = (F.col("between_ss") / (k - 1)) / within_ms
    ok = (F.col("k") >= 2) & (n > k) & (within_ms > 0)
    f = F.when(ok, f)
    return tot.crossJoin(between).select(
        F.col("k"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), f.alias("f"),
        special.f_sf(f, k - 1, n - k).alias("p_value"))


def gaussian_fit(df: DataFrame, x: str, group: Sequence[str]) -> DataFrame:
    """(group…, n, mu, sigma): mean and sample deviation per group, sigma null
    for fewer than two rows."""
    group = _g(group)
    return df.where(F.col(x).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(x).cast("double")).alias("mu"),
        F.stddev_samp(F.col(x).cast("double")).alias("sigma"))


def normal_density(x: Column, mu: Column, sigma: Column) -> Column:
    ok = sigma.isNotNull() & (sigma > 0)
    return F.when(ok, special.normal_pdf(x.cast("double"), mu, sigma))


def exponential_density(x: Column, rate: Column) -> Column:
    return rate * F.exp(-rate * x)


def kernel_density(df: DataFrame, x: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a common grid of ``points``
    between the overall minimum and maximum, bandwidth σ·n^(−1/5).

    Every task adds its rows to one grid per group, so the shuffle carries
    one grid for each task and group, whatever the number of rows.
    """
    data = df.where(F.col(x).isNotNull() & F.col(group).isNotNull()).select(group, F.col(x).cast("double").alias("__x"))
    grid = data.agg(F.min("__x").alias("__a"), F.max("__x").alias("__b"))
    params = (data.groupBy(group).agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp("__x").alias("__sd"))
              .where((F.col("__n") >= 2) & (F.col("__sd") > 0))
              .select(group, "__n", (F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2)).alias("__h"))
              .crossJoin(grid))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids, sums = {}, {}
        for batch in batches:
            for key, rows in batch.groupby(group):
                if key not in grids:
                    n, h, a, b = rows[["__n", "__h", "__a", "__b"]].iloc[0]
                    grids[key] = a + np.arange(points) * ((b - a) / (points - 1)), h, n * h * math.sqrt(2 * math.pi)
                    sums[key] = np.zeros(points)
                at, h, scale = grids[key]
                values = rows["__x"].to_numpy()
                for i in range(0, len(values), 1024):
                    far = (at[:, None] - values[i:i + 1024]) / h
                    sums[key] += np.exp(-far * far / 2).sum(axis=1) / scale
        for key, held in sums.items():
            yield pd.DataFrame({group: key, "k": np.arange(points), "x": grids[key][0], "density": held})

    kind = df.schema[group].dataType.simpleString()
    parts = data.join(F.broadcast(params), group).mapInPandas(add, f"`{group}` {kind}, k int, x double, density double")
    return parts.groupBy(group, "k", "x").agg(F.sum("density").alias("density"))


def normal_qq(df: DataFrame, x: str, buckets: int = 64) -> DataFrame:
    """(i, theoretical, value, slope, intercept): the i-th smallest value against
    the standard normal quantile at Filliben's position, with the least-squares
    line of value on theoretical over all points."""
    data = df.where(F.col(x).isNotNull())
    counts = data.groupBy(x).agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_sums(counts, x, ["n"], buckets=buckets)
    total = counts.agg(F.sum("n").alias("__N"))
    # Each distinct value fans out to its consecutive ranks inside its own row.
    points = (cum.crossJoin(F.broadcast(total))
              .select(F.col(x).cast("double").alias("value"), "__N",
                      F.explode(F.sequence(F.col("cum_n") - F.col("n") + 1, F.col("cum_n"))).alias("i")))
    nn = F.col("__N").cast("double")
    mn = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    m = (F.when(F.col("i") == F.col("__N"), mn).when(F.col("i") == 1, F.lit(1.0) - mn)
         .otherwise((F.col("i") - 0.3175) / (nn + 0.365)))
    pts = points.select(F.col("i").cast("long").alias("i"), special.normal_ppf(m).alias("theoretical"), "value")
    line = pts.agg(F.regr_slope("value", "theoretical").alias("slope"),
                   F.regr_intercept("value", "theoretical").alias("intercept"))
    return pts.crossJoin(F.broadcast(line))


def binned_normality(df: DataFrame, x: str, group: Sequence[str] = (), bins: int = 10,
                     critical_constant: float = 1.223) -> DataFrame:
    """Binned Kolmogorov–Smirnov check against a normal fitted to the binned
    data, each bin taken at its upper edge: per group (n, mean, sd, d,
    critical, reject).  Work after the bin counts touches ``bins`` rows per
    group."""
    group = _g(group)
    data = df.where(F.col(x).isNotNull())
    rng = data.groupBy(*group).agg(F.min(F.col(x).cast("double")).alias("lo"),
                                   F.max(F.col(x).cast("double")).alias("hi"))
    hist = histogram_fixed(data, x, bins, group, ranges=rng)
    w = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    wg = Window.partitionBy(*group)
    e, c = F.col("hi"), F.col("n")
    step1 = hist.select(*group, "bin", e.alias("e"), c.alias("c"), F.sum(c).over(wg).alias("__n"),
                        F.sum(c).over(w).alias("__cum"))
    step2 = step1.withColumn("__mean", F.sum(F.col("c") * F.col("e")).over(wg) / F.col("__n"))
    step3 = step2.withColumn("__sd", F.sqrt(F.sum(F.col("c") * F.pow(F.col("e") - F.col("__mean"), 2)).over(wg)
                                             / F.nullif(F.col("__n") - 1, F.lit(0))))
    gap = F.abs(F.col("__cum") / F.col("__n") - special.normal_cdf(F.try_divide(F.col("e") - F.col("__mean"), F.col("__sd"))))
    out = step3.withColumn("__gap", gap).groupBy(*group).agg(
        F.first("__n").alias("n"), F.first("__mean").alias("mean"), F.first("__sd").alias("sd"),
        F.max("__gap").alias("d"))
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    critical = F.lit(critical_constant) / F.sqrt(F.col("n").cast("double"))
    return out.select(*group, F.col("n").cast("long").alias("n"), F.col("mean"), F.when(ok, F.col("sd")).alias("sd"),
                      F.when(ok, F.col("d")).alias("d"), critical.alias("critical"),
                      F.when(ok, F.col("d") > critical).alias("reject"))
