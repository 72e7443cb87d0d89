"""Top-k, ranks and prefix sums that never route a whole table through one task.

A window without a partition key sends every row to a single task.  For a
global order these helpers cut the value axis into ranges at approximate
quantiles (one small aggregate), total each range, turn those totals into
offsets over a handful of rows, and finish with windows that are partitioned
by range.  The cut points only balance the work; the results are exact.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.session import small_side


def top_n_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], n: int = 5) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken by
    the caller's order columns).  Spark plans this as a group-limited window."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def with_range_bucket(df: DataFrame, value: str, group: Sequence[str] = (), buckets: int = 64) -> DataFrame:
    """Attach ``__bucket``: how many approximate-quantile cut points of the value
    (per group, when group keys are given) lie at or below it.  Equal values
    share a bucket and buckets follow the value order."""
    group = list(group)
    probs = [i / buckets for i in range(1, buckets)]
    cuts_expr = F.percentile_approx(F.col(value), probs, 10_000).alias("__cuts")
    if group:
        cuts = df.groupBy(*group).agg(cuts_expr)
        keyed = df.join(cuts, group)
    else:
        # One row: a bounded broadcast.
        keyed = df.crossJoin(F.broadcast(df.agg(cuts_expr)))
    return (keyed.withColumn("__bucket", F.size(F.filter(F.col("__cuts"), lambda c: c <= F.col(value))))
            .drop("__cuts"))


def cumulative_sums(df: DataFrame, value: str, sums: Iterable[str], group: Sequence[str] = (),
                    descending: bool = False, buckets: int | None = 64) -> DataFrame:
    """For a table with one row per (group…, value), add ``cum_<s>`` = the sum of
    ``s`` over rows of the same group whose value is at or before this row's
    value in the chosen direction.

    ``buckets=None`` uses one window per group, for groups whose distinct
    values are known to be few (grey levels, heart rates).  Otherwise the
    range-bucket scheme in the module docstring spreads each group over up to
    ``buckets`` tasks, so neither a large group nor a global order lands on
    a single task.
    """
    sums = list(sums)
    group = list(group)
    order = F.col(value).desc() if descending else F.col(value).asc()
    if buckets is None:
        w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(s).over(w).alias(f"cum_{s}") for s in sums])
    keyed = with_range_bucket(df, value, group, buckets)
    if descending:
        keyed = keyed.withColumn("__bucket", -F.col("__bucket"))
    totals = keyed.groupBy(*group, "__bucket").agg(*[F.sum(s).alias(f"__tot_{s}") for s in sums])
    # At most `buckets` rows per group feed this window.
    wo = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "__bucket",
                            *[F.coalesce(F.sum(f"__tot_{s}").over(wo), F.lit(0)).alias(f"__off_{s}")
                              for s in sums])
    wi = Window.partitionBy(*group, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = keyed.join(offsets, [*group, "__bucket"]) if group else keyed.join(F.broadcast(offsets), "__bucket")
    return joined.select(*df.columns, *[(F.col(f"__off_{s}") + F.sum(s).over(wi)).alias(f"cum_{s}")
                                        for s in sums])


def value_counts_spans(df: DataFrame, value: str, group: Sequence[str] = (), buckets: int | None = 64) -> DataFrame:
    """One row per (group…, distinct value) with ``n`` rows and the zero-based
    position range [``start``, ``end``) the value occupies in the ascending
    order of its group, and the group size ``total``."""
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_sums(counts, value, ["n"], group=group, buckets=buckets)
    w = Window.partitionBy(*group) if group else None
    spans = cum.select(*group, value, "n", (F.col("cum_n") - F.col("n")).alias("start"), F.col("cum_n").alias("end"))
    if group:
        totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
        return spans.join(totals, group)
    return spans.crossJoin(F.broadcast(counts.agg(F.sum("n").alias("total"))))


def values_at_positions(spans: DataFrame, value: str, positions: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Pick, for each (group…, name, pos) in ``positions``, the value of
    ``spans`` (from ``value_counts_spans``) whose range covers ``pos``.

    Positions are gathered into one small array per group first, so the big
    span table is filtered where it lies and only matching spans move on.
    """
    group = list(group)
    wanted = positions.groupBy(*group).agg(F.collect_list(F.struct("name", "pos")).alias("__want")) if group \
        else positions.agg(F.collect_list(F.struct("name", "pos")).alias("__want"))
    joined = spans.join(wanted, group) if group else spans.crossJoin(F.broadcast(wanted))
    hits = joined.select(*group, value, F.explode(F.filter(
        F.col("__want"), lambda w: (w["pos"] >= F.col("start")) & (w["pos"] < F.col("end")))).alias("__w"))
    return hits.select(*group, F.col("__w.name").alias("name"), F.col("__w.pos").alias("pos"),
                       F.col(value).alias("value"))


def interpolated_quantiles(df: DataFrame, value: str, probs: dict[str, float], group: Sequence[str] = (),
                           buckets: int | None = 64) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at zero-based
    position p·(n − 1), one row per group with ``n`` and one column per name
    in ``probs``.  Exact, without buffering a group's values in one task."""
    group = list(group)
    spans = value_counts_spans(df, value, group, buckets)
    sizes = spans.select(*group, "total").distinct()
    parts = []
    for name, p in probs.items():
        exact = (F.col("total") - 1) * F.lit(float(p))
        lo = F.floor(exact).cast("long")
        parts.append(sizes.select(*group, F.lit(f"{name}__lo").alias("name"), lo.alias("pos")))
        parts.append(sizes.select(*group, F.lit(f"{name}__hi").alias("name"),
                                  F.least(lo + 1, F.col("total") - 1).alias("pos")))
    positions = parts[0]
    for extra in parts[1:]:
        positions = positions.unionByName(extra)
    picked = values_at_positions(spans, value, positions, group)
    wide = (picked.groupBy(*group).pivot("name", [f"{n}__{e}" for n in probs for e in ("lo", "hi")])
            .agg(F.first("value")))
    out = wide.join(sizes, group) if group else wide.crossJoin(sizes)
    cols = [*group, F.col("total").alias("n")]
    for name, p in probs.items():
        exact = (F.col("total") - 1) * F.lit(float(p))
        frac = exact - F.floor(exact)
        lo_v, hi_v = F.col(f"{name}__lo").cast("double"), F.col(f"{name}__hi").cast("double")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return out.select(*cols)


def gapless_numbers(rows: DataFrame, runs: Sequence[str], at: str, into: str, group: Sequence[str] = ()) -> DataFrame:
    """Add ``into``: 0, 1, 2, … over the rows of each group, without sorting any group in one task.

    ``runs`` names the stretches of rows that are already in order and how the
    stretches follow each other (the file and the start of its split, or the
    task that sorted a range); ``at`` grows by one from row to row within a
    stretch of a group.  Only a count for each stretch is gathered.  ``rows``
    is read twice, so it must be a written table or give the same rows again.
    """
    group, runs = list(group), list(runs)
    counted = rows.groupBy(*group, *runs).agg(F.min(at).alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*group).orderBy(*runs).rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(*group, *runs, (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    return rows.join(small_side(starts), [*group, *runs]).withColumn(into, F.col(at) + F.col("__shift")).drop("__shift")
