"""The encoded and standardised feature table that adoption models read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.cleaning import drop_incomplete
from cauce.operators.features import named_vector, vector_names
from cauce.plans.pets import LABEL, NUMERIC, distinct_pets

LEVELS = ("pet_type", "breed", "size")


def standardised_features(pets: DataFrame) -> dict[str, Column]:
    """One standardised column for each number and each value of the categories, by name.

    Means and deviations come from ``pets``; a constant feature gives 0.  The
    driver holds one line for each value, as the wide table has a column for it."""
    moments = pets.agg(F.count(F.lit(1)).alias("n"), *[f(F.col(c).cast("double")).alias(f"{c}_{name}") for c in NUMERIC
                                                       for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]).first()
    n = moments["n"]

    def scaled(value: Column, mean: float | None, sd: float | None) -> Column:
        return (value.cast("double") - mean) / sd if sd else F.lit(0.0)

    pairs = pets.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in LEVELS])))
    found = {}
    for row in pairs.groupBy("column", "value").count().orderBy("column", "value").collect():
        share = row["count"] / n
        sd = (share * (1 - share) * n / (n - 1)) ** 0.5 if n > 1 else 0.0
        found[f"{row['column']}_{row['value']}"] = scaled(F.col(row["column"]) == row["value"], share, sd)
    return found | {c: scaled(F.col(c), moments[f"{c}_mean"], moments[f"{c}_sd"]) for c in NUMERIC}


def write_wide(pets: DataFrame, features: dict[str, Column], path: str) -> None:
    """One row for each pet with a column for each feature.  Values may differ in case only, so names are case-sensitive."""
    conf = pets.sparkSession.conf
    before = conf.get("spark.sql.caseSensitive")
    conf.set("spark.sql.caseSensitive", "true")
    try:
        pets.select("pet_id", "label", *[c.alias(name) for name, c in features.items()]).write.parquet(path)
    finally:
        conf.set("spark.sql.caseSensitive", before)


def known_pets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pets with a known outcome, as ``label``, and nothing missing."""
    known = distinct_pets(spark, base_dir).where(F.col(LABEL).isin("0", "1"))
    return drop_incomplete(known, [*LEVELS, *NUMERIC]).withColumn("label", F.col(LABEL).cast("int"))


def pet_feature_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """(pet_id, feature, value, label) for pets with a known outcome and nothing missing.

    The same features are written to ``path`` as a wide table, one named column for each."""
    from cauce.session import cut_lineage, workspace

    pets = cut_lineage(known_pets(spark, base_dir))
    features = standardised_features(pets)
    write_wide(pets, features, path or f"{workspace(spark, 'pet-features')}/wide")
    long = F.array(*[F.struct(F.lit(name).alias("feature"), c.alias("value")) for name, c in features.items()])
    return pets.select("pet_id", F.inline(long), "label").select("pet_id", "feature", "value", "label")


def margin_weights(rows: DataFrame, penalty: float = 0.01, model_dir: str | None = None) -> list[tuple[str, float]]:
    """Name and weight of every feature of a linear support-vector model of ``label`` (0 or 1), and its intercept.

    Minimises the mean hinge loss plus half of ``penalty`` times the squared
    weights.  Names come from the attributes of the vector ``features``, so a
    weight can't be read beside another feature.  The model is saved in ``model_dir``.
    """
    from pyspark.ml.classification import LinearSVC

    model = LinearSVC(regParam=penalty, maxIter=50, tol=1e-9, standardization=False, aggregationDepth=2).fit(rows)
    if model_dir:
        model.write().save(model_dir)
    return [*zip(vector_names(rows), model.coefficients.toArray().tolist()), ("(intercept)", float(model.intercept))]


def adoption_feature_weights(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """(feature, weight): how much each standardised pet attribute counts for adoption, or against it if negative.

    Without adopted pets or without others there is nothing to tell, and no row."""
    from cauce.session import cut_lineage, workspace

    pets = cut_lineage(known_pets(spark, base_dir))
    weights = []
    if pets.select("label").distinct().count() == 2:
        rows = cut_lineage(pets.select("label", named_vector(standardised_features(pets))))
        weights = margin_weights(rows, model_dir=model_dir or f"{workspace(spark, 'adoption-weights')}/model")
    return spark.createDataFrame(weights, "feature string, weight double")
