import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from cauce.operators import networks

LAYERS = [2, 6, 4, 3]


def _points():
    """Made-up points in three classes that no straight line divides."""
    x = np.random.default_rng(1).normal(size=(2500, 2))
    return x, (x[:, 0] * x[:, 1] > 0).astype(np.int64) + (x[:, 0] > 1)


def test_gradient_matches_differences():
    x, y = _points()
    weights = np.random.default_rng(2).normal(size=sum((n + 1) * m for n, m in zip(LAYERS, LAYERS[1:])))
    gradient = networks.loss_and_gradient(weights, LAYERS, x, y)[1:]
    for i in range(len(weights)):
        step = np.eye(len(weights))[i] * 1e-5
        up, down = (networks.loss_and_gradient(w, LAYERS, x, y)[0] for w in (weights + step, weights - step))
        assert abs((up - down) / 2e-5 - gradient[i]) < 1e-3


def test_network_fits_as_well_as_mllib(spark):
    """The fitted model is MLlib's own, so both can be judged by the same loss over all rows."""
    x, y = _points()
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x, y)], ["features", "label"]).repartition(3)
    found = networks.fit_network(rows, LAYERS, max_iter=40, seed=3)
    usual = MultilayerPerceptronClassifier(layers=LAYERS, maxIter=40, seed=3).fit(rows)
    loss, least = (networks.loss_and_gradient(m.weights.toArray(), LAYERS, x, y)[0] / len(y) for m in (found, usual))
    assert loss < least * 1.1 + 0.01
    assert found.transform(rows).where("prediction = label").count() > 0.9 * len(y)
