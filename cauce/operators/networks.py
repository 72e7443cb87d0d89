"""Feed-forward networks, trained by all tasks together.

Every step of L-BFGS needs the loss and its gradient over all training rows.
Tasks work them out for whole blocks of rows as matrix products, and only
their sums travel.  The trained weights are held by an MLlib model, which
predicts and is saved like any other.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

#: Rows multiplied at once.
BLOCK = 1000


def _blocks(rows: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while part := list(islice(rows, BLOCK)):
        yield np.array([r["features"].toArray() for r in part]), np.array([r["label"] for r in part], dtype=np.int64)


def _unrolled(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(inputs × outputs, bias) of every layer, in the order in which MLlib keeps them."""
    found, at = [], 0
    for n, m in zip(layers, layers[1:]):
        found.append((weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]))
        at += n * m + m
    return found


def loss_and_gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cross-entropy summed over the rows, followed by its gradient.  Hidden units are sigmoid, the last layer is a softmax."""
    parts, seen = _unrolled(weights, layers), [x]
    for w, b in parts[:-1]:
        seen.append(1 / (1 + np.exp(-np.clip(seen[-1] @ w + b, -500, 500))))
    out = seen[-1] @ parts[-1][0] + parts[-1][1]
    out -= out.max(axis=1, keepdims=True)
    logs = out - np.log(np.exp(out).sum(axis=1, keepdims=True))
    rows = np.arange(len(y))
    found = [np.array([-logs[rows, y].sum()])]
    delta = np.exp(logs)
    delta[rows, y] -= 1
    gradient = []
    for (w, _), below in zip(reversed(parts), reversed(seen)):
        gradient += [delta.sum(axis=0), (below.T @ delta).ravel()]
        delta = (delta @ w.T) * below * (1 - below)
    return np.concatenate(found + gradient[::-1])


def descend(judge: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, max_iter: int, tolerance: float,
            memory: int = 10) -> np.ndarray:
    """Where L-BFGS ends on the function whose value and gradient ``judge`` gives.

    It stops when the value fell by no more than the share ``tolerance`` of the first one in ``memory`` steps."""
    value, slope = judge(at)
    values, steps = [value], deque(maxlen=memory)
    for _ in range(max_iter):
        way, weights = -slope, []
        for moved, turned in reversed(steps):
            weights.append(moved @ way / (moved @ turned))
            way = way - weights[-1] * turned
        if steps:
            moved, turned = steps[-1]
            way = way * (moved @ turned) / (turned @ turned)
        for (moved, turned), weight in zip(steps, reversed(weights)):
            way = way + (weight - turned @ way / (moved @ turned)) * moved
        down = slope @ way
        size, low, high = 1.0 if steps else 1 / max(1.0, float(np.linalg.norm(slope))), 0.0, np.inf
        # A step must lower the value and leave the steepest part of the slope behind.
        for _ in range(20):
            new_value, new_slope = judge(at + size * way)
            if not new_value <= value + 1e-4 * size * down:
                high = size
            elif new_slope @ way < 0.9 * down:
                low = size
            else:
                break
            size = (low + high) / 2 if high < np.inf else 2 * size
        if not new_value < value:
            break
        if (new_slope - slope) @ way > 0:
            steps.append((size * way, new_slope - slope))
        at, value, slope = at + size * way, new_value, new_slope
        values.append(value)
        if len(values) > memory and values[-memory - 1] - value <= tolerance * values[0]:
            break
    return at


def fit_network(train: DataFrame, layers: Sequence[int], max_iter: int, seed: int, tolerance: float = 1e-6):
    """An MLlib perceptron for ``features`` and ``label``, fitted on all rows of ``train`` from seeded weights."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.linalg import Vectors

    context = train.sparkSession.sparkContext
    untrained = MultilayerPerceptronClassifier(layers=list(layers), maxIter=0, seed=seed)
    some = train.select("features", "label").limit(1)
    rows = train.select("features", "label").rdd
    if rows.getNumPartitions() > context.defaultParallelism:
        rows = rows.coalesce(context.defaultParallelism)
    blocks = rows.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)

    def judge(weights: np.ndarray) -> tuple[float, np.ndarray]:
        held = context.broadcast(weights)

        def total(part: Iterator) -> Iterator[np.ndarray]:
            found = np.zeros(len(held.value) + 1)
            for x, y in part:
                found += loss_and_gradient(held.value, layers, x, y)
            yield found

        found = blocks.mapPartitions(total).treeReduce(np.add) / n
        held.unpersist()
        return found[0], found[1:]

    try:
        n = blocks.map(lambda block: len(block[1])).sum()
        start = untrained.fit(some).weights.toArray()
        best = descend(judge, start, max_iter, tolerance)
    finally:
        blocks.unpersist()
    return untrained.setInitialWeights(Vectors.dense(best)).fit(some)
