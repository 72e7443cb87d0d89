"""House sales: summaries, price trends and price models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import stats
from cauce.sources.tables import read_table

FEATURES = ("bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "condition", "yr_built")


def price_number(col: str = "price") -> Column:
    """Price text as a number; text that does not cast ('$1,000', 'consultar') is null."""
    return F.expr(f"try_cast({col} as double)")


def floors_number() -> Column:
    return F.expr("try_cast(floors as double)")


def _feature_exprs() -> dict[str, Column]:
    return {f: (floors_number() if f == "floors" else F.col(f)) for f in FEATURES}


def house_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    houses = read_table(spark, base_dir, "houses")
    return stats.describe_columns(houses, {"price": price_number(), **_feature_exprs()})


def house_feature_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    houses = read_table(spark, base_dir, "houses").where(price_number().isNotNull())
    return stats.feature_trends(houses, price_number(), _feature_exprs())


def house_price_box(spark: SparkSession, base_dir: str) -> DataFrame:
    houses = (read_table(spark, base_dir, "houses").select("condition", price_number().alias("price"))
              .where(F.col("condition").isNotNull() & F.col("price").isNotNull()))
    return stats.box_summary(houses, "price", ["condition"])


# ---- price regression -------------------------------------------------------------

GRID = [(r, i, e) for r in (0.1, 0.01) for i in (False, True) for e in (0.0, 0.5, 1.0)]


def usable_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose price casts to a decimal and whose seven features are
    present; floors as float.  A ``price_cast_failed`` flag counts the rest."""
    houses = read_table(spark, base_dir, "houses").withColumn(
        "price_dec", F.expr("try_cast(price as decimal(20,2))")).withColumn(
        "floors", F.expr("try_cast(floors as float)"))
    return houses


def price_cast_report(houses: DataFrame) -> DataFrame:
    """How many sales have a price that is no number, and how many lack the floors after the cast."""
    return houses.agg(F.count_if(F.col("price_dec").isNull() & F.col("price").isNotNull()).alias("price_cast_failed"),
                      F.count_if(F.col("floors").isNull()).alias("floors_missing"))


def regression_split(spark: SparkSession, base_dir: str, seed: int = 42):
    """(train, test) of usable rows with scaled features fitted on training rows."""
    from pyspark.ml.feature import StandardScaler

    from cauce.operators import models
    from cauce.session import cut_lineage

    rows = (usable_sales(spark, base_dir).where(F.col("price_dec").isNotNull()).dropna(subset=list(FEATURES))
            .withColumn("label", F.col("price_dec").cast("double"))
            .withColumn("__row", F.concat_ws("|", "house_id", "sale_date", "price")))
    rows = models.assemble(rows, list(FEATURES), "raw_features")
    train, test = models.seeded_split(rows, "__row", seed)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True).fit(train)
    return cut_lineage(scaler.transform(train)), cut_lineage(scaler.transform(test)), scaler


def house_price_regression(spark: SparkSession, base_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Linear price model tuned by 10-fold cross-validated RMSE on training
    rows; test rmse and r2, and the row counts.  Predictions (with house_id),
    the tuned model and the number of failed casts are stored."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.regression import LinearRegression
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from cauce.operators import evaluation, models
    from cauce.session import publish, workspace

    out_dir = out_dir or workspace(spark, "house-prices")
    publish(price_cast_report(usable_sales(spark, base_dir)), "casts", f"{out_dir}/failed_casts")
    train, test, _ = regression_split(spark, base_dir, seed)
    train = models.with_folds(train, "__row", seed + 1, 10)
    lr = LinearRegression(maxIter=10)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.fitIntercept, [False, True])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                        foldCol="fold", numFolds=10, parallelism=4)
    model = cv.fit(train)
    model.bestModel.write().overwrite().save(f"{out_dir}/model")
    pred = model.transform(test).select("house_id", "label", "prediction")
    pred.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    pred = spark.read.parquet(f"{out_dir}/predictions")
    metrics = evaluation.regression_metrics(pred, "label", "prediction")
    counts = train.agg(F.count(F.lit(1)).cast("double").alias("train_rows")).crossJoin(
        test.agg(F.count(F.lit(1)).cast("double").alias("test_rows")))
    return metrics.crossJoin(counts).select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
          for m in ("rmse", "r2", "test_rows", "train_rows")])).alias("x")).select("x.*")


def house_price_holdout_tuning(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Validation RMSE of every grid point on one seeded 80/20 holdout of the
    training rows; the lowest (first listed on ties) is chosen."""
    from pyspark.ml.regression import LinearRegression

    from cauce.operators import evaluation, models

    train, _, _ = regression_split(spark, base_dir, seed)
    fit_part, valid = models.seeded_split(train, "__row", seed + 7)

    def task(point):
        reg, icpt, en = point

        def run():
            m = LinearRegression(maxIter=10, regParam=reg, fitIntercept=icpt, elasticNetParam=en).fit(fit_part)
            rmse = evaluation.regression_metrics(m.transform(valid), "label", "prediction").first().rmse
            return (reg, icpt, en, float(rmse))
        return run

    results = models.run_parallel([task(p) for p in GRID])
    best = min(range(len(results)), key=lambda i: (results[i][3], i))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(results)],
                                 "reg_param double, fit_intercept boolean, elastic_net double, "
                                 "validation_rmse double, chosen boolean")
