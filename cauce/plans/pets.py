"""Shelter pet records: category dictionaries, correlations, count-based
naive Bayes and adoption classifiers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators import stats
from cauce.sources.tables import read_table

CATEGORIES = ("pet_type", "breed", "color", "size")
NUMERIC = ("age_months", "weight_kg", "vaccinated", "health_condition", "days_in_shelter", "adoption_fee",
           "previous_owner")
LABEL = "adoption_status"


def distinct_pets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows sharing a pet_id are copies, so one row per pet_id."""
    return read_table(spark, base_dir, "pets").dropDuplicates(["pet_id"])


def category_index(df: DataFrame, columns=CATEGORIES) -> DataFrame:
    """(column, value, n, code): codes 0.. by descending frequency, ties by value.
    One window per column over its distinct values."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in columns])).alias("kv")).select("kv.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def pet_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_index(distinct_pets(spark, base_dir))


def pet_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    pets = distinct_pets(spark, base_dir).where(F.col(LABEL).isin("0", "1"))
    pets = pets.dropna(subset=list(NUMERIC)).withColumn(LABEL, F.col(LABEL).cast("double"))
    return stats.correlation_matrix(pets, [*NUMERIC, LABEL])


BINARY = ("vaccinated", "health_condition", "previous_owner")


def pet_count_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """prior(label) × Π p(feature = value | label) for every label and binary
    feature combination, from counts in one aggregate per label."""
    pets = (distinct_pets(spark, base_dir).where(F.col(LABEL).isin("0", "1")).dropna(subset=list(BINARY)))
    per = pets.groupBy(F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("nc"),
        *[F.count_if(F.col(f) == v).alias(f"{f}_{v}") for f in BINARY for v in (0, 1)])
    total = per.agg(F.sum("nc").alias("__N"))
    import itertools

    # The 16 (label, feature values) cells, as one small local table.
    combos = spark.createDataFrame([(lab, *vals) for lab in ("0", "1") for vals in itertools.product((0, 1), repeat=3)],
                                   "label string, " + ", ".join(f"{f} int" for f in BINARY)).coalesce(1)
    joined = combos.join(F.broadcast(per), "label", "left").crossJoin(F.broadcast(total))
    score = F.coalesce(F.col("nc"), F.lit(0)) / F.col("__N")
    for f in BINARY:
        cnt = F.when(F.col(f) == 0, F.col(f"{f}_0")).otherwise(F.col(f"{f}_1"))
        score = score * F.coalesce(F.try_divide(cnt, F.col("nc")), F.lit(0.0))
    return joined.select("label", *BINARY, score.cast("double").alias("score"))


# ---- adoption classifiers -------------------------------------------------------

def adoption_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pets with a 0/1 label and no missing feature."""
    pets = distinct_pets(spark, base_dir).where(F.col(LABEL).isin("0", "1"))
    return pets.dropna(subset=[*CATEGORIES, *NUMERIC])


def balance_classes(df: DataFrame, label: str, key: str, seed: int = 17) -> DataFrame:
    """Keep the minority class whole and sample the majority at minority ÷
    majority by a seeded draw per key (sizes end up roughly equal)."""
    from cauce.functions.random import uniform

    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    frac = counts.agg(F.min("__n").alias("__min"))
    rates = counts.crossJoin(frac).select(label, (F.col("__min") / F.col("__n")).alias("__rate"))
    return df.join(F.broadcast(rates), label).where(uniform(seed, key) < F.col("__rate")).drop("__rate")


def adoption_pipeline_stages():
    """Encoders and scaler; all are fitted on the rows given to ``fit``.

    The indexers add one index for levels they have not seen.  It comes last,
    and the encoder drops it: one indicator for each level, none for others."""
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    indexer = StringIndexer(inputCols=list(CATEGORIES), outputCols=[f"{c}_idx" for c in CATEGORIES],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES],
                           dropLast=True)
    numeric = VectorAssembler(inputCols=list(NUMERIC), outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=False, withStd=True)
    features = VectorAssembler(inputCols=[*[f"{c}_vec" for c in CATEGORIES], "numeric_scaled"], outputCol="features")
    label = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc")
    return label, [indexer, onehot, numeric, scaler, features]


def fit_adoption_models(spark: SparkSession, base_dir: str, seed: int = 42, kinds=("svm", "forest"),
                        parallelism: int = 4):
    """Balance, split 80/20 by a seeded draw per pet_id, then tune each model
    by 5-fold cross-validated accuracy with folds drawn per pet_id.  Returns
    (test rows, {kind: fitted PipelineModel}).

    Encoders and scaler are fitted once, and all fits read the same encoded
    rows.  A forest grown to the greatest depth answers for the others too."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LinearSVC, RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import IndexToString
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from cauce.operators import models, tree_curves
    from cauce.session import cut_lineage, workspace

    known = models.fitting_rows(adoption_rows(spark, base_dir), rows_per_task=50_000)
    rows = balance_classes(known, LABEL, "pet_id")
    train, test = models.seeded_split(rows, "pet_id", seed)
    train = cut_lineage(models.with_folds(train, "pet_id", seed + 1, 5))
    test = cut_lineage(test)
    label_indexer, stages = adoption_pipeline_stages()
    encoders = Pipeline(stages=[label_indexer, *stages]).fit(train)
    encoded = models.fitting_rows(encoders.transform(train).select("label", "features", "fold"), rows_per_task=50_000)
    svm = LinearSVC()
    grid = ParamGridBuilder().addGrid(svm.maxIter, [10, 20]).addGrid(svm.regParam, [0.1, 0.01]).build()
    # Remembering each row's node spares the walk from the root on every level.
    forest = RandomForestClassifier(seed=seed, cacheNodeIds=True, checkpointInterval=-1)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_status", labels=encoders.stages[0].labels)

    def tuned(kind: str) -> PipelineModel:
        if kind == "forest":
            model = tree_curves.tuned_forest(encoded, forest, [5, 20], [2, 10], workspace(spark, "adoption-folds"))
        else:
            model = CrossValidator(estimator=svm, estimatorParamMaps=grid, foldCol="fold", numFolds=5,
                                   parallelism=parallelism,
                                   evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), seed=seed).fit(encoded)
        return PipelineModel([*encoders.stages, model, to_text])

    return test, dict(zip(kinds, models.run_parallel([partial(tuned, kind) for kind in kinds])))


def pet_adoption_classification(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-set accuracy, weighted precision, recall, F1 and ROC AUC of the
    tuned linear SVM and random forest; predictions and models are stored."""
    from pyspark.ml.functions import vector_to_array

    from cauce.operators import evaluation, models
    from cauce.session import workspace

    out_dir = out_dir or workspace(spark, "adoption")
    test, fitted = fit_adoption_models(spark, base_dir)

    def judged(kind: str) -> DataFrame:
        model = fitted[kind]
        pred = model.transform(test)
        score = vector_to_array("rawPrediction")[1]
        stored = pred.select("pet_id", "label", "prediction", score.alias("score"))
        stored.write.mode("overwrite").parquet(f"{out_dir}/predictions_{kind}")
        model.write().overwrite().save(f"{out_dir}/model_{kind}")
        stored = spark.read.parquet(f"{out_dir}/predictions_{kind}")
        auc = evaluation.roc_auc(stored, F.col("label") == 1, "score").first()["auc"]
        prf = evaluation.weighted_prf(stored, "label", "prediction", [0.0, 1.0])
        return prf.select(F.explode(F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
            F.struct(F.lit("weighted_precision").alias("metric"), F.col("weighted_precision").alias("value")),
            F.struct(F.lit("weighted_recall").alias("metric"), F.col("weighted_recall").alias("value")),
            F.struct(F.lit("weighted_f1").alias("metric"), F.col("weighted_f1").alias("value")),
            F.struct(F.lit("auc").alias("metric"), F.lit(auc).cast("double").alias("value")))).alias("m")).select(
            F.lit(kind).alias("model"), "m.metric", "m.value")

    return reduce(DataFrame.unionByName, models.run_parallel([partial(judged, kind) for kind in fitted]))


def adoption_model_roundtrip(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the tuned forest pipeline, load it back and predict the test rows
    with both; predictions are the original label text."""
    from pyspark.ml import PipelineModel

    from cauce.session import workspace

    test, fitted = fit_adoption_models(spark, base_dir, kinds=("forest",))
    path = model_dir or f"{workspace(spark, 'adoption-roundtrip')}/forest"
    fitted["forest"].write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = fitted["forest"].transform(test).select("pet_id", F.col("predicted_status").alias("prediction"))
    b = loaded.transform(test).select("pet_id", F.col("predicted_status").alias("prediction_reloaded"))
    return a.join(b, "pet_id")
