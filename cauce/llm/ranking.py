"""Running totals over a seeded random order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(*parts: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the values and the seed, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(2**53))


def total_before(rows: DataFrame, groups: list[str], place: str, ties: list[str], value: str, into: str,
                 per_slice: int = 2000) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``place``, a number in [0, 1), then by ``ties``.  The
    unit interval is cut into equal slices; slices are totalled first, and only
    the rows of one slice are ever sorted together.  A group that holds most of
    the table is therefore spread over as many tasks as it has slices.
    ``groups`` must hold no nulls.  ``rows`` is read twice: store it first.
    """
    slices = max(1, rows.count() // per_slice)
    cut = rows.withColumn("_slice", F.floor(F.col(place) * slices))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(*groups, "_slice").agg(F.sum(value).alias("_total"))
               .select(*groups, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy(*groups, "_slice").orderBy(place, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, [*groups, "_slice"])
            .withColumn(into, F.col("_within") + F.col("_offset"))
            .drop("_slice", "_within", "_offset"))
