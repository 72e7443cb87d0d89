"""Two-dimensional densities of related wine measurements."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.sources.tables import read_table

RELATED = (("fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar"),
           ("chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density"),
           ("ph", "sulphates", "alcohol"))
#: Densities below this are given as 0.
NEGLIGIBLE = 1e-12


def pair_density(points: DataFrame, grid: int = 50) -> DataFrame:
    """Gaussian kernel density of weighted points (x_feature, y_feature, x, y, n) on a grid for each pair.

    The bandwidth is the sample covariance times n^(-1/3).  A pair with fewer
    than three points, a constant side or points on one line has no rows.
    Every task adds its points to the grids of all pairs, so the shuffle
    carries one grid for each task and pair, whatever the number of points.
    """
    keys = ["x_feature", "y_feature"]
    means = points.groupBy(*keys).agg(
        F.sum("n").alias("total"), *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"m{c}") for c in "xy"],
        *[F.min(c).alias(f"min_{c}") for c in "xy"], *[F.max(c).alias(f"max_{c}") for c in "xy"])
    centred = points.join(F.broadcast(means.select(*keys, "mx", "my")), keys)
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    spreads = centred.groupBy(*keys).agg(F.sum(dx * dx * F.col("n")).alias("xx"), F.sum(dx * dy * F.col("n")).alias("xy"),
                                         F.sum(dy * dy * F.col("n")).alias("yy"))
    grids = {}
    for r in means.join(spreads, keys).collect():
        if r["total"] < 3 or r["xx"] * r["yy"] - r["xy"] ** 2 <= 1e-12 * r["xx"] * r["yy"]:
            continue
        bandwidth = np.array([[r["xx"], r["xy"]], [r["xy"], r["yy"]]]) / (r["total"] - 1) * r["total"] ** (-1 / 3)
        steps = np.arange(grid) / (grid - 1)
        xs, ys = (r[f"min_{c}"] + steps * (r[f"max_{c}"] - r[f"min_{c}"]) for c in "xy")
        whiten = np.linalg.inv(np.linalg.cholesky(bandwidth))
        at = np.stack([np.repeat(xs, grid), np.tile(ys, grid)])
        grids[r["x_feature"], r["y_feature"]] = (at, whiten, 2 * np.pi * r["total"] * np.sqrt(np.linalg.det(bandwidth)))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for pair, rows in batch.groupby(keys):
                if pair not in grids:
                    continue
                at, whiten, scale = grids[pair]
                centres, held = whiten @ at, sums.setdefault(pair, np.zeros(at.shape[1]))
                placed = whiten @ rows[["x", "y"]].to_numpy().T
                for i in range(0, placed.shape[1], 256):
                    part = placed[:, i:i + 256]
                    far = (centres[0][:, None] - part[0]) ** 2 + (centres[1][:, None] - part[1]) ** 2
                    held += np.exp(-far / 2) @ rows["n"].to_numpy()[i:i + 256] / scale
        for pair, held in sums.items():
            i, j = np.divmod(np.arange(grid * grid), grid)
            yield pd.DataFrame({"x_feature": pair[0], "y_feature": pair[1], "i": i, "j": j, "x": grids[pair][0][0],
                                "y": grids[pair][0][1], "density": held})

    parts = points.mapInPandas(add, "x_feature string, y_feature string, i int, j int, x double, y double, density double")
    density = F.sum("density")
    return parts.groupBy(*keys, "i", "j", "x", "y").agg(
        F.when(density < NEGLIGIBLE, 0.0).otherwise(density).alias("density"))


def wine_pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Densities of the fifteen pairs of related measurements over distinct samples."""
    from cauce.session import cut_lineage

    pairs = [p for group in RELATED for p in combinations(group, 2)]
    samples = read_table(spark, base_dir, "wine_samples").distinct()
    both = samples.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("x_feature"), F.lit(b).alias("y_feature"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs])))
    # Measurements are rounded, so many samples share a point.
    points = (both.where("x is not null and y is not null and not isnan(x) and not isnan(y)")
              .groupBy("x_feature", "y_feature", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    return pair_density(cut_lineage(points))
