"""Encoders, named vectors and the models that read them, on made-up rows with a known pattern."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cauce.operators.encoding import RateEncoder
from cauce.plans.game_hits import hit_metrics


def test_rates_leave_out_the_own_fold(spark, tmp_path):
    r = random.Random(1)
    rows = [(r.choice(["a", "b", None]), r.randrange(2), r.randrange(3)) for _ in range(60)]
    frame = spark.createDataFrame(rows, "kind string, label int, fold int")
    encoder = RateEncoder(["kind"], "label", "fold", weight=5.0).fit(frame, str(tmp_path))

    def rate(kind, fold=None):
        others = [(k, l) for k, l, f in rows if f != fold]
        base = (sum(l for _, l in others) + 1) / (len(others) + 2)
        same = [l for k, l in others if k == kind]
        share = (sum(same) + 5 * base) / (len(same) + 5)
        return round(math.log(share / (1 - share)), 9)

    trained = encoder.transform(frame, training=True).collect()
    assert Counter((x.kind, x.fold, round(x.kind_rate, 9)) for x in trained) == Counter((k, f, rate(k, f)) for k, _, f in rows)
    new = encoder.transform(spark.createDataFrame([("a",), (None,), ("never seen",)], "kind string")).collect()
    assert {x.kind: round(x.kind_rate, 9) for x in new} == {k: rate(k) for k in ("a", None, "never seen")}


def test_hit_metrics_of_known_chances(spark):
    frame = lambda rows: spark.createDataFrame(rows, "label int, chance double")
    train, test = frame([(1, 0.8), (0, 0.4)]), frame([(1, 0.9), (1, 0.2), (0, 0.6), (0, 0.1), (0, 0.3)])
    found = {r.metric: r.value for r in hit_metrics(train, test).collect()}
    assert found == pytest.approx({"accuracy": 0.6, "precision_yes": 0.5, "recall_yes": 0.5, "auc": 4 / 6, "majority_share": 0.6,
                                   "train_log_loss": -(math.log(0.8) + math.log(0.6)) / 2, "constant_log_loss": math.log(2), "train_rows": 2, "test_rows": 5})
    none = {r.metric: r.value for r in hit_metrics(train.limit(0), test.limit(0)).collect()}
    assert none.pop("auc") is None and set(none.values()) == {0.0}
