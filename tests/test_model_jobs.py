"""Model jobs on made-up tables whose pattern is known, so that a broken fit, split or encoder shows."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from cauce.operators import evaluation
from cauce.plans import houses, images, pets
from cauce.sources.tables import SCHEMAS


def write_table(spark, folder, name, rows):
    """Write dictionaries as a raw table; columns not named are null."""
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_regression_metrics_and_log_loss(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 0.5), (3.0, 3.0, 0.0), (5.0, 3.0, 1.0)], "label double, guess double, p double")
    found = evaluation.regression_metrics(rows, "label", "guess").first()
    assert found.rmse == pytest.approx(math.sqrt(5 / 3)) and found.r2 == pytest.approx(1 - 5 / 8)
    assert evaluation.regression_metrics(rows.where("label = 1"), "label", "guess").first().r2 is None
    loss = rows.agg(evaluation.log_loss(rows, "label", F.col("p"))).first()[0]
    assert loss == pytest.approx((math.log(2) - math.log(1e-15)) / 3)


def made_up_pets(count):
    """Vaccinated pets are adopted, others are not; a third is adopted."""
    r = random.Random(4)
    return [{"pet_id": i, "pet_type": r.choice(["dog", "cat"]), "breed": r.choice("abc"), "color": "grey", "size": r.choice("SML"),
             "age_months": r.randrange(1, 90), "weight_kg": r.uniform(1, 30), "vaccinated": int(i % 3 == 0), "health_condition": 0,
             "days_in_shelter": r.randrange(90), "adoption_fee": r.randrange(200), "previous_owner": r.randrange(2),
             "adoption_status": str(int(i % 3 == 0))} for i in range(count)]


def test_balancing_keeps_the_smaller_class_whole(spark, tmp_path):
    rows = pets.adoption_rows(spark, write_table(spark, tmp_path, "pets", made_up_pets(900)))
    kept = {r.adoption_status: r["count"] for r in pets.balance_classes(rows, pets.LABEL, "pet_id").groupBy(pets.LABEL).count().collect()}
    assert kept["1"] == 300 and 240 < kept["0"] < 360


def test_encoders_learn_levels_and_scale_from_the_fitted_rows(spark, tmp_path):
    rows = pets.adoption_rows(spark, write_table(spark, tmp_path, "pets", made_up_pets(60)))
    _, stages = pets.adoption_pipeline_stages()
    model = Pipeline(stages=stages).fit(rows)
    levels = 2 + 3 + 1 + 3
    known = [r.features.toArray() for r in model.transform(rows).collect()]
    assert all(len(v) == levels + len(pets.NUMERIC) and v[:levels].sum() == 4 for v in known)
    spreads = np.std(known, axis=0, ddof=1)[levels:]
    assert [round(s, 6) for s, c in zip(spreads, pets.NUMERIC) if c != "health_condition"] == [1.0] * 6
    unseen = model.transform(rows.withColumn("breed", F.lit("never seen"))).first().features.toArray()
    assert unseen[:levels].sum() == 3


def test_adoption_models_find_the_pattern_and_survive_storage(spark, tmp_path):
    folder = write_table(spark, tmp_path, "pets", made_up_pets(240))
    found = {(r.model, r.metric): r.value for r in pets.pet_adoption_classification(spark, folder, f"{tmp_path}/out").collect()}
    rows = pets.adoption_rows(spark, folder)
    for kind in ("svm", "forest"):
        stored = {r.pet_id: r for r in spark.read.parquet(f"{tmp_path}/out/predictions_{kind}").collect()}
        right = [r.label == r.prediction for r in stored.values()]
        assert found[kind, "accuracy"] == pytest.approx(sum(right) / len(right)) and found[kind, "accuracy"] > 0.9
        assert found[kind, "auc"] > 0.95
        again = PipelineModel.load(f"{tmp_path}/out/model_{kind}").transform(rows.where(F.col("pet_id").isin(list(stored)))).collect()
        assert len(again) == len(stored)
        assert all(r.prediction == stored[r.pet_id].prediction and r.predicted_status == str(int(r.prediction)) for r in again)


def test_price_models_recover_a_linear_price(spark, tmp_path):
    r = random.Random(6)
    rows = []
    for i in range(160):
        house = {"house_id": str(i), "sale_date": "20200101", "bedrooms": r.randrange(1, 6), "bathrooms": float(r.randrange(1, 4)),
                 "sqft_living": r.randrange(500, 4000), "sqft_lot": r.randrange(900, 9000), "floors": str(r.randrange(1, 4)),
                 "condition": r.randrange(1, 6), "yr_built": r.randrange(1900, 2015)}
        price = 90_000 + 200 * house["sqft_living"] + 5_000 * house["bedrooms"]
        rows.append(house | {"price": "on request" if i < 5 else str(price)})
    folder = write_table(spark, tmp_path, "houses", rows)
    tuned = houses.house_price_holdout_tuning(spark, folder).collect()
    assert len(tuned) == len(houses.GRID) and [t.validation_rmse for t in tuned if t.chosen] == [min(t.validation_rmse for t in tuned)]
    found = {m.metric: m.value for m in houses.house_price_regression(spark, folder, f"{tmp_path}/out").collect()}
    assert found["train_rows"] + found["test_rows"] == 155
    assert found["r2"] > 0.999
    assert spark.read.parquet(f"{tmp_path}/out/failed_casts").first().price_cast_failed == 5


def test_digit_network_separates_bright_bands(spark, tmp_path):
    r = np.random.default_rng(2)
    rows = []
    for i in range(80):
        picture = r.integers(0, 40, 1024)
        picture[i % 4 * 256:][:256] += 200
        rows.append({"image_id": i, "label": i % 4, "split": "test" if i >= 60 else "train", "pixels": picture.tolist()})
    folder = write_table(spark, tmp_path, "grey_images", rows)
    found = {m.metric: m.value for m in images.image_digit_network(spark, folder, f"{tmp_path}/net", max_iter=15).collect()}
    assert found["accuracy"] == 1.0 and found["test_rows"] == 20 and found["log_loss"] < 0.3
