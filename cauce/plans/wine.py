"""Wine laboratory samples: distribution checks, tests of alcohol across
quality classes, and the prepared feature table for quality models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.functions.random import uniform
from cauce.operators import histograms, stats
from cauce.operators.features import minmax_scale, zscore
from cauce.operators.ordering import top_n_per_group
from cauce.sources.tables import WINE_MEASUREMENTS, read_table


def distinct_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows sharing a sample_id are copies, so one row per sample_id."""
    return read_table(spark, base_dir, "wine_samples").dropDuplicates(["sample_id"])


def _alcohol_by_quality(spark, base_dir):
    return distinct_samples(spark, base_dir).where(F.col("alcohol").isNotNull() & F.col("quality").isNotNull())


def wine_alcohol_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.anova_oneway(_alcohol_by_quality(spark, base_dir), "alcohol", "quality")


def wine_bartlett(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.bartlett_test(_alcohol_by_quality(spark, base_dir), "alcohol", "quality")


def wine_alcohol_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    return stats.kernel_density(_alcohol_by_quality(spark, base_dir), "alcohol", "quality", points)


def wine_gaussian_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample's alcohol under the normal fitted to its own quality."""
    rows = _alcohol_by_quality(spark, base_dir).select("sample_id", "quality", "alcohol")
    fit = stats.gaussian_fit(rows, "alcohol", ["quality"])
    ok = (F.col("n") >= 2) & (F.col("sigma") > 0)
    return (rows.join(F.broadcast(fit), "quality")
            .select("sample_id", "quality", "alcohol", "mu", F.when(ok, F.col("sigma")).alias("sigma"),
                    F.when(ok, stats.normal_density(F.col("alcohol"), F.col("mu"), F.col("sigma"))).alias("density")))


def wine_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sample_id, measurement, value) for the eleven measurements."""
    wide = distinct_samples(spark, base_dir)
    return wide.unpivot("sample_id", list(WINE_MEASUREMENTS), "measurement", "value")


def wine_ks_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.binned_normality(wine_long(spark, base_dir), "value", ["measurement"])


def wine_normal_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.normal_qq(distinct_samples(spark, base_dir).select("alcohol"), "alcohol")


def wine_pair_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    out = histograms.histogram_2d(distinct_samples(spark, base_dir), "alcohol", "volatile_acidity", bins)
    return out.select("alcohol_bin", F.col("volatile_acidity_bin").alias("acidity_bin"), "n")


MODEL_FEATURES = ("alcohol", "volatile_acidity", "sulphates", "citric_acid", "total_sulfur_dioxide")
QUALITY_CAPS = {5: 120, 6: 120, 7: 100}


def cap_classes(df: DataFrame, label: str, key: str, caps: dict, keep: float = 4 / 9, seed: int = 2024) -> DataFrame:
    """Visit the rows of each capped class in ``key`` order, keep each with
    probability ``keep`` (a seeded draw per key) until the cap is reached;
    other classes pass whole.  The filter by the largest cap is a literal, which
    Spark plans as a group limit: each task sends at most that many rows per
    class to the shuffle however large the class."""
    capped = df.where(F.col(label).isin(list(caps)))
    drawn = capped.where(uniform(seed, key) < keep)
    limit = F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))])
    from pyspark.sql import Window
    w = Window.partitionBy(label).orderBy(key)
    kept = (drawn.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= max(caps.values()))
            .where(F.col("__rn") <= F.element_at(limit, F.col(label))).drop("__rn"))
    return df.where(~F.col(label).isin(list(caps)) | F.col(label).isNull()).unionByName(kept)


def wine_feature_table(spark: SparkSession, base_dir: str, seed: int = 2024) -> DataFrame:
    """Min-max then z-score (population) every measurement to 6 places, cap
    qualities 5, 6 and 7, and keep five model features."""
    rows = distinct_samples(spark, base_dir).dropna()
    scaled = zscore(minmax_scale(rows, list(WINE_MEASUREMENTS), 6), list(WINE_MEASUREMENTS), 6)
    kept = cap_classes(scaled, "quality", "sample_id", QUALITY_CAPS, seed=seed)
    return kept.select("sample_id", *MODEL_FEATURES, "quality")


def knn_validation_curve(rows: DataFrame, key: str, features, label: str, ks=range(1, 50), seed: int = 42):
    """Train and test accuracy of k-nearest-neighbour voting for every k, from
    one neighbour search of up to max(k) neighbours per row."""
    from cauce.operators import models

    train, test = models.seeded_split(rows, key, seed)
    kmax = max(ks)
    queries = train.select(key, *features).unionByName(test.select(key, *features))
    neigh = models.nearest_neighbours(train, queries, key, features, label, kmax)
    preds = models.knn_curve(neigh, None, ks)
    truth = (train.select(F.col(key).alias("q"), F.col(label).alias("y"), F.lit("train").alias("part"))
             .unionByName(test.select(F.col(key).alias("q"), F.col(label).alias("y"), F.lit("test").alias("part"))))
    acc = (preds.join(truth, "q").groupBy("k", "part")
           .agg(F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("acc")))
    return acc.groupBy("k").pivot("part", ["train", "test"]).agg(F.first("acc")).select(
        F.col("k").cast("int").alias("k"), F.col("train").alias("train_accuracy"), F.col("test").alias("test_accuracy"))


def mark_chosen(curve: DataFrame, param: str) -> DataFrame:
    """Flag the parameter with the largest test ÷ |train − test| (zero gap
    wins, smallest parameter on ties)."""
    from cauce.operators.evaluation import select_by_gap

    best = curve.agg(F.min_by(param, select_by_gap(curve, param)).alias("__best"))
    return curve.crossJoin(best).withColumn("chosen", F.col(param) == F.col("__best")).drop("__best")


def wine_quality_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    from cauce.session import cut_lineage

    rows = cut_lineage(wine_feature_table(spark, base_dir))
    curve = knn_validation_curve(rows, "sample_id", list(MODEL_FEATURES), "quality")
    return mark_chosen(curve, "k")


def wine_quality_network(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Feed-forward network 5-128-64-9 predicting quality 0..8 from the five
    prepared features; accuracy and weighted F1 on held-out rows."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from cauce.operators import models, networks
    from cauce.session import cut_lineage, workspace

    rows = cut_lineage(wine_feature_table(spark, base_dir).withColumn("label", F.col("quality").cast("double")))
    rows = models.assemble(rows, list(MODEL_FEATURES))
    train, test = models.seeded_split(rows, "sample_id", seed)
    model = networks.fit_network(train, [len(MODEL_FEATURES), 128, 64, 9], max_iter=200, seed=seed)
    model.write().overwrite().save(model_dir or f"{workspace(spark, 'wine-network')}/model")
    pred = model.transform(test)
    f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(pred)
    summary = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                       F.count(F.lit(1)).cast("double").alias("test_rows"))
    return summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("weighted_f1").alias("metric"), F.lit(float(f1)).alias("value")),
        F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").alias("value")))).alias("m")).select("m.*")
