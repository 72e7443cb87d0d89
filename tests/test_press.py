import pytest


def test_auc_equals_pair_share(spark):
    from pyspark.sql import functions as F
    from cauce.operators import evaluation
    rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.7), (0, 0.8)]
    df = spark.createDataFrame(rows, "y int, s double")
    auc = evaluation.roc_auc(df, F.col("y") == 1, "s").first().auc
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - want) < 1e-12
