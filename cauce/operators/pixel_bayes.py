"""Naive Bayes over grey images, scored inside each image's own row.

Counts by class, position and grey value are bounded by the number of classes,
positions and values, however many images there are.  They travel to the tasks
as one packed table, so no pixel is shuffled for a prediction.  Several fits
over different subsets of the images share one pass over the pixels: a bit mask
on each image says which fits it trains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LEVELS = 256
#: Probability of a value that a class never showed at a position.
MISSING_P = 1e-5
SIGMA_FLOOR = 1e-3
#: Images scored at once; each holds one number per class and position.
IMAGES_AT_ONCE = 16


def counts_by_fit(images: DataFrame, trains: str, fits: int) -> DataFrame:
    """(label, pos, value, n0, n1, …): the images with this value there, for each fit whose bit is set in ``trains``."""
    pixels = images.select("label", trains, F.posexplode("pixels").alias("pos", "value"))
    return pixels.groupBy("label", "pos", "value").agg(*_sums_by_fit(trains, fits))


def sizes_by_fit(images: DataFrame, trains: str, fits: int) -> DataFrame:
    """(label, n0, n1, …): the images of each class that train each fit."""
    return images.groupBy("label").agg(*_sums_by_fit(trains, fits))


def _sums_by_fit(trains: str, fits: int) -> list[Column]:
    return [F.sum(F.shiftright(trains, i).bitwiseAND(F.lit(1))).alias(f"n{i}") for i in range(fits)]


def packed_counts(cells: DataFrame, labels: np.ndarray, fits: Sequence[str], positions: int) -> np.ndarray:
    """Counts as [fit, class, position, value].  The last value stands for all outside 0..255 and is never seen."""
    found = cells.where(F.col("value").between(0, LEVELS - 1)).select("label", "pos", "value", *fits).toArrow()
    table = np.zeros((len(fits), len(labels), positions, LEVELS + 1), dtype=np.uint32)
    at = np.searchsorted(labels, found["label"].to_numpy()), found["pos"].to_numpy(), found["value"].to_numpy()
    for i, fit in enumerate(fits):
        table[i][at] = found[fit].to_numpy()
    return table


def normal_parameters(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and floored sample deviation by class and position, from one fit's counts."""
    values = np.arange(LEVELS, dtype=np.float64)
    seen = counts[..., :LEVELS].astype(np.float64)
    n = seen.sum(axis=-1)
    mean = seen @ values / np.maximum(n, 1)
    squares = np.einsum("cpv,cpv->cp", seen, (values - mean[..., None]) ** 2)
    return mean, np.maximum(np.sqrt(squares / np.maximum(n - 1, 1)), SIGMA_FLOOR)


def histogram_costs(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """−ln p by class, position and value, p the share of the class's images with this value there."""
    size = np.log(np.maximum(sizes, 1))[:, None, None]
    return np.where(counts > 0, size - np.log(np.maximum(counts, 1)), -math.log(MISSING_P))


def normal_costs(mean: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """−ln density by class, position and value under a normal for every position."""
    far = (np.arange(LEVELS + 1, dtype=np.float64) - mean[..., None]) / sigma[..., None]
    return far * far / 2 + np.log(sigma * math.sqrt(2 * math.pi))[..., None]


def _levels(pixels) -> np.ndarray:
    """Grey values in two bytes each, all outside 0..255 as the last one."""
    grey = np.asarray(pixels, dtype=np.float64)
    return np.where((grey >= 0) & (grey < LEVELS), grey, LEVELS).astype(np.uint16)


def total_costs(pixels: np.ndarray, by_cell: np.ndarray) -> np.ndarray:
    """The sum over its pixels for each image and class.  ``by_cell`` has a row of classes for each position and value."""
    positions = pixels.shape[1]
    cells = np.arange(positions) * (LEVELS + 1) + pixels
    return np.ones(positions) @ by_cell.take(cells, axis=0)


def classifier(spark: SparkSession, labels: np.ndarray, sizes: np.ndarray, models: Sequence[tuple],
               costs: Callable[..., np.ndarray]):
    """A function of (pixels, trains): for each model the class with the smallest sum of ``costs`` − ln prior.

    A grey value costs the same in every image, so costs are worked out once for
    a group of images and looked up for each pixel.
    Sums are compared at six decimals, and ties go to the lowest class.
    A model gives null for images whose bit in ``trains`` is set, and where it has no class at all.
    ``sizes`` holds the training images by model and class.
    """
    held = spark.sparkContext.broadcast(models)

    @pandas_udf("array<int>")
    def best(pixels: pd.Series, trains: pd.Series) -> pd.Series:
        found = np.full((len(pixels), len(sizes)), None, dtype=object)
        grey = np.array([_levels(p) for p in pixels])
        for m, (model, size) in enumerate(zip(held.value, sizes)):
            rows = np.flatnonzero((trains.to_numpy() >> m) & 1 == 0)
            if not size.any() or not len(rows):
                continue
            prior = np.where(size > 0, np.log(np.maximum(size, 1) / size.sum()), -np.inf)
            by_cell = np.ascontiguousarray(np.moveaxis(costs(*model), 0, -1)).reshape(-1, len(labels))
            for i in range(0, len(rows), IMAGES_AT_ONCE):
                part = rows[i:i + IMAGES_AT_ONCE]
                totals = np.round(total_costs(grey[part], by_cell) - prior, 6)
                found[part, m] = labels[np.argmin(totals, axis=1)].tolist()
        return pd.Series(list(found))

    # Called nondeterministic so that filters on the outcome don't score each image again.
    return best.asNondeterministic()
