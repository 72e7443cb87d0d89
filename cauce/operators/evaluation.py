"""Classifier and regressor evaluation over scored tables.

Curves are built from counts per distinct score: descending prefix sums
(range-bucketed, see ``ordering``) give the positives and negatives at or
above each threshold, and areas follow from each point's own counts, so no
step needs the previous row of a global order.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.ordering import cumulative_sums


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """(actual, predicted, n) for every pair of ``classes``, zero counts included."""
    spark = df.sparkSession
    kind = df.schema[actual].dataType.simpleString()
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], f"actual {kind}, predicted {kind}")
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).alias("n"))


def per_class_scores(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """(class_label, precision, recall, f1, support) with 0/0 taken as 0; one
    aggregate pass."""
    aggs = []
    for i, c in enumerate(classes):
        aggs += [F.count_if((F.col(actual) == c) & (F.col(predicted) == c)).alias(f"tp_{i}"),
                 F.count_if(F.col(predicted) == c).alias(f"pp_{i}"),
                 F.count_if(F.col(actual) == c).alias(f"ap_{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(classes):
        tp, pp, ap = F.col(f"tp_{i}"), F.col(f"pp_{i}"), F.col(f"ap_{i}")
        p = F.coalesce(F.try_divide(tp.cast("double"), pp), F.lit(0.0))
        r = F.coalesce(F.try_divide(tp.cast("double"), ap), F.lit(0.0))
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(str(c)).alias("class_label"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), ap.alias("support")))
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def class_report(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """Per-class scores plus 'macro avg' and 'weighted avg' rows carrying the
    total support."""
    per = per_class_scores(df, actual, predicted, classes)
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("class_label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))

    def wavg(c):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total), F.lit(0.0))

    weighted = per.agg(F.lit("weighted avg").alias("class_label"), wavg("precision").alias("precision"),
                       wavg("recall").alias("recall"), wavg("f1").alias("f1"), total.alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def weighted_prf(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """One row: accuracy, support-weighted precision, recall and F1, and rows."""
    rep = class_report(df, actual, predicted, classes).where(F.col("class_label") == "weighted avg")
    acc = df.agg(F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"),
                 F.count(F.lit(1)).alias("runs"))
    return acc.crossJoin(rep).select("accuracy", F.col("precision").alias("weighted_precision"),
                                     F.col("recall").alias("weighted_recall"), F.col("f1").alias("weighted_f1"),
                                     "runs")


def accuracy(df: DataFrame, actual: str, predicted: str) -> Column:
    return F.avg((F.col(actual) == F.col(predicted)).cast("double"))


def score_counts(df: DataFrame, positive: Column, score: str, buckets: int = 64) -> DataFrame:
    """Per distinct score: pos and neg counts, cum_pos and cum_neg at or above
    it, and the totals P and N."""
    counts = df.groupBy(F.col(score).alias("s")).agg(F.count_if(positive).alias("pos"),
                                                     F.count_if(~positive).alias("neg"))
    cum = cumulative_sums(counts, "s", ["pos", "neg"], descending=True, buckets=buckets)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(df: DataFrame, positive: Column, score: str) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score plus the origin (null threshold)."""
    c = score_counts(df, positive, score)
    pts = c.select(F.col("s").cast("double").alias("threshold"),
                   F.try_divide(F.col("cum_neg").cast("double"), F.when(F.col("P") > 0, F.col("N"))).alias("fpr"),
                   F.try_divide(F.col("cum_pos").cast("double"), F.when(F.col("N") > 0, F.col("P"))).alias("tpr"))
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(origin)


def roc_auc(df: DataFrame, positive: Column, score: str) -> DataFrame:
    """One row (auc, positives, negatives): the trapezoid area under the ROC
    curve, each step computed from its own point's counts."""
    c = score_counts(df, positive, score)
    step = F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")) / 2.0
    area = c.agg(F.sum(step).alias("__a"), F.first("P").alias("P"), F.first("N").alias("N"))
    sizes = df.agg(F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"))
    return sizes.crossJoin(area).select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__a") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        "positives", "negatives")


def pr_curve(df: DataFrame, positive: Column, score: str) -> DataFrame:
    """(threshold, precision, recall) per distinct score plus (null, 1, 0)."""
    c = score_counts(df, positive, score)
    pts = c.select(F.col("s").cast("double").alias("threshold"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                   F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("recall"))
    start = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(start)


def average_precision(df: DataFrame, positive: Column, score: str) -> DataFrame:
    """One row (average_precision, positives): Σ Δrecall × precision, a step
    sum without interpolation; null without positives."""
    c = score_counts(df, positive, score)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    ap = c.agg(F.sum(F.when(F.col("P") > 0, term)).alias("average_precision"))
    sizes = df.agg(F.count_if(positive).alias("positives"))
    return ap.crossJoin(sizes).select(F.when(F.col("positives") > 0, F.col("average_precision"))
                                      .alias("average_precision"), "positives")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rmse and r2 = 1 − SSE / SST, null where all labels are equal."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    stats = df.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("__sse"),
                   F.var_pop(F.col(label).cast("double")).alias("__v"), F.count(F.lit(1)).alias("__n"))
    return stats.select("rmse", (F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__v") * F.col("__n"))).alias("r2"))


def log_loss(df: DataFrame, label: str, probability: Column, eps: float = 1e-15) -> Column:
    """Mean of −ln p(true label), p clipped to [eps, 1]."""
    return F.avg(-F.log(F.least(F.greatest(probability, F.lit(eps)), F.lit(1.0))))


def select_by_gap(curve: DataFrame, param: str, train: str = "train_accuracy", test: str = "test_accuracy") -> Column:
    """Ordering key for choosing a swept parameter: largest test ÷ |train − test|
    (a zero gap wins outright), smallest parameter on ties.  Use with min_by."""
    gap = F.abs(F.col(train) - F.col(test))
    ratio = F.when(gap == 0, F.lit(float("inf"))).otherwise(F.col(test) / gap)
    return F.struct(-F.round(ratio, 12), F.col(param))
