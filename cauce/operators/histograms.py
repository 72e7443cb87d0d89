"""Histograms as tables: (group…, bin, lo, hi, n, share).

Rows are reduced to bin counts with one partial aggregate; empty bins come
from a generated bin sequence per group, never from the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin number 1..bins of x in [lo, hi]: half-open bins, the last closed.
    Values outside the range give null.

    The floor estimate is corrected by one step against the edges
    lo + k·(hi − lo)/bins, so a value exactly on a reported edge always lands
    in the bin that edge opens, whatever the rounding of the division.
    """
    width = (hi - lo) / F.lit(float(bins))
    raw = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    down = F.when(x < lo + (raw - 1) * width, 1).otherwise(0)
    up = F.when((raw < bins) & (x >= lo + raw * width), 1).otherwise(0)
    return (F.when((x < lo) | (x > hi), F.lit(None).cast("int"))
            .when(x == hi, F.lit(bins))
            .otherwise(raw - down + up))


def value_ranges(df: DataFrame, x: str, group: Sequence[str] = ()) -> DataFrame:
    """Per group [lo, hi] = [min, max], widened to [v − 0.5, v + 0.5] when
    constant."""
    group = list(group)
    agg = df.where(F.col(x).isNotNull()).groupBy(*group).agg(F.min(x).cast("double").alias("__mn"),
                                                              F.max(x).cast("double").alias("__mx"))
    same = F.col("__mn") == F.col("__mx")
    return agg.select(*group,
                      F.when(same, F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("lo"),
                      F.when(same, F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("hi"))


def histogram_fixed(df: DataFrame, x: str, bins: int, group: Sequence[str] = (), weight: str | None = None,
                    ranges: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram per group over [lo, hi] (default min–max).

    Returns (group…, bin, lo, hi, n, share) with every bin present; ``n`` is a
    row count, or the sum of ``weight`` when given, and ``share`` divides by the
    in-range total.
    """
    group = list(group)
    data = df.where(F.col(x).isNotNull())
    ranges = ranges if ranges is not None else value_ranges(data, x, group)
    measure = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    # The range table has one row per group; it is tiny next to the data.
    keyed = data.join(F.broadcast(ranges), group) if group else data.crossJoin(F.broadcast(ranges))
    counted = (keyed.withColumn("bin", equal_bin(F.col(x).cast("double"), F.col("lo"), F.col("hi"), bins))
               .where(F.col("bin").isNotNull())
               .groupBy(*group, "bin").agg(measure.alias("n")))
    all_bins = ranges.select(*group, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    full = (all_bins.join(counted, [*group, "bin"], "left")
            .select(*group, "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lo_b"),
                    F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("hi_b"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))
    totals = full.groupBy(*group).agg(F.sum("n").alias("__total"))
    joined = full.join(totals, group) if group else full.crossJoin(totals)
    return joined.select(*group, "bin", F.col("lo_b").alias("lo"), F.col("hi_b").alias("hi"), "n",
                         F.try_divide(F.col("n").cast("double"), F.col("__total")).alias("share"))


def histogram_edges(df: DataFrame, x: str, edges: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """Histogram over given, possibly unequal edges: bin b holds
    edges[b−1] ≤ x < edges[b], the last also x = edges[-1]; values outside are
    dropped.  Adds density = n ÷ (N × width), N the rows kept."""
    group = list(group)
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    k = len(edges) - 1
    xv = F.col(x).cast("double")
    bin_no = (F.when((xv < edges[0]) | (xv > edges[-1]), F.lit(None).cast("int"))
              .when(xv == edges[-1], F.lit(k))
              .otherwise(F.size(F.filter(edge_arr, lambda e: e <= xv))))
    counted = (df.where(F.col(x).isNotNull()).withColumn("bin", bin_no).where(F.col("bin").isNotNull())
               .groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("n")))
    spark = df.sparkSession
    bins = spark.createDataFrame([(i + 1, float(edges[i]), float(edges[i + 1])) for i in range(k)],
                                 "bin int, lo double, hi double")
    if group:
        keys = counted.select(*group).distinct()
        bins = keys.crossJoin(F.broadcast(bins))
    full = bins.join(counted, [*group, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    totals = full.groupBy(*group).agg(F.sum("n").alias("__total"))
    joined = full.join(totals, group) if group else full.crossJoin(totals)
    return joined.select(*group, "bin", "lo", "hi", "n",
                         F.try_divide(F.col("n").cast("double"),
                                      F.col("__total") * (F.col("hi") - F.col("lo"))).alias("density"))


def histogram_2d(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Joint equal-width bin counts of two columns over rows where both are
    present; only occupied cells are returned."""
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rx = value_ranges(data, x).select(F.col("lo").alias("__xlo"), F.col("hi").alias("__xhi"))
    ry = value_ranges(data, y).select(F.col("lo").alias("__ylo"), F.col("hi").alias("__yhi"))
    keyed = data.crossJoin(F.broadcast(rx)).crossJoin(F.broadcast(ry))
    return (keyed.select(equal_bin(F.col(x).cast("double"), F.col("__xlo"), F.col("__xhi"), bins).alias(f"{x}_bin"),
                         equal_bin(F.col(y).cast("double"), F.col("__ylo"), F.col("__yhi"), bins).alias(f"{y}_bin"))
            .groupBy(f"{x}_bin", f"{y}_bin").agg(F.count(F.lit(1)).alias("n")))


def stem_leaf(df: DataFrame, x: str, group: Sequence[str] = (), scale: int = 10) -> DataFrame:
    """Counts by stem = floor(x / scale) and leaf = x − scale·stem."""
    stem = F.floor(F.col(x) / scale).cast("int")
    return (df.where(F.col(x).isNotNull())
            .select(*group, stem.alias("stem"), (F.col(x) - stem * scale).cast("int").alias("leaf"))
            .groupBy(*group, "stem", "leaf").agg(F.count(F.lit(1)).alias("n")))
