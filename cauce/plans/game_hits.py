"""Which games sell over 100,000 copies, and when the catalogue's games came out."""

from __future__ import annotations

import ast
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cauce.functions.dates import CATALOG_DATE_FORMATS, parse_date
from cauce.functions.random import uniform
from cauce.operators import cleaning
from cauce.plans.games import NOT_SPECIFIED
from cauce.sources.tables import read_table


def release_year(text: str = "release_date") -> Column:
    """The year of a catalogue date; null for text that is no real date in digits."""
    digits = F.col(text).rlike(r"^([0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4})$")
    return F.when(digits, F.year(parse_date(text, CATALOG_DATE_FORMATS)))


def sales_classes(sales: DataFrame) -> DataFrame:
    """(title_key, console, sold_100k) for titles that sold up to a million on a console.

    The chart counts in millions and repeats titles, so the largest figure of
    a title and console counts."""
    known = cleaning.drop_incomplete(sales, ["game_title", "total_sales"])
    best = (known.groupBy(F.lower("game_title").alias("title_key"), F.coalesce("console", F.lit(NOT_SPECIFIED)).alias("console"))
            .agg(F.max("total_sales").alias("best")).where("best <= 1"))
    # Sales are stored in single precision, where 0.1 exceeds the double 0.1.
    return best.select("title_key", "console",
                       F.when(F.col("best") > F.lit(0.1).cast("float"), "Yes").otherwise("No").alias("sold_100k"))


def filled_catalog(catalog: DataFrame) -> DataFrame:
    """Scores in double precision with the median for missing ones, and 'Not Specified' for missing text."""
    scored = cleaning.fill_median(catalog.withColumn("user_score", F.col("user_score").cast("double")), "user_score")
    return cleaning.fill_constant(scored, {c: NOT_SPECIFIED for c in ("genres", "publisher", "product_rating")})


def game_hit_table(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Training rows for predicting hits: catalogue facts with the class of each title and console.

    The table and the missing values per column, before and after filling, are
    written under ``folder``."""
    from cauce.session import publish, workspace

    folder = folder or workspace(spark, "game-hits")
    catalog = read_table(spark, base_dir, "game_catalog")
    filled = filled_catalog(catalog)
    for name, rows in (("missing-before", catalog), ("missing-after", filled)):
        publish(cleaning.null_profile(rows), name, f"{folder}/{name}")
    facts = filled.dropna(subset=["title", "release_date"]).select(
        F.lower("title").alias("title_key"), "genres", "publisher", "product_rating", release_year().alias("release_year"),
        "user_score").distinct()
    rows = facts.join(sales_classes(read_table(spark, base_dir, "game_sales")), "title_key")
    return publish(rows.select("title_key", "console", "genres", "publisher", "product_rating", "release_year", "user_score",
                               "sold_100k"), "hits", f"{folder}/hits")


@F.pandas_udf(IntegerType())
def platform_count(lists: pd.Series) -> pd.Series:
    """Distinct platform names in a list of records written as a Python literal; null for any other text."""
    def count(text: str | None) -> int | None:
        try:
            records = ast.literal_eval(text) if text else None
            return len({r["Platform"] for r in records if "Platform" in r}) if isinstance(records, list) else None
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None

    return lists.map(count, na_action=None).astype("Int32")


def catalog_release_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games by release year and number of platforms; undated games stay visible under a null year."""
    games = read_table(spark, base_dir, "game_catalog").distinct()
    return (games.select(release_year().alias("release_year"), platform_count("platforms_info").alias("platform_count"),
                         F.col("release_date").isNull().alias("undated"))
            .groupBy("release_year", "platform_count")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("undated").alias("without_date")))


CATEGORIES = ("console", "genres", "publisher", "product_rating")
HIT_FEATURES = (*[f"{c}_rate" for c in CATEGORIES], "year", "year_known", "user_score")


def hit_metrics(train: DataFrame, test: DataFrame) -> DataFrame:
    """(metric, value) from rows with ``label`` and ``chance``, both from 0 to 1; see ``game_hit_classification``."""
    from cauce.operators.evaluation import roc_auc

    yes, called = F.col("label") == 1, F.col("chance") >= 0.5
    right = test.agg(F.count_if(yes == called).alias("right"), F.count_if(yes & called).alias("hits"), F.count_if(called).alias("called"),
                     F.count_if(yes).alias("yes"), F.count(F.lit(1)).alias("n")).first()
    auc = roc_auc(test, yes, "chance").first()["auc"]
    chance = F.least(F.greatest(F.when(yes, F.col("chance")).otherwise(1 - F.col("chance")), F.lit(1e-15)), F.lit(1.0))
    fit = train.agg(F.avg(-F.log(chance)).alias("loss"), F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).first()
    constant = -sum(p * math.log(p) for p in (fit.share or 0.0, 1 - (fit.share or 0.0)) if p > 0)

    def share(part: int, whole: int) -> float:
        return part / whole if whole else 0.0

    found = {"accuracy": share(right.right, right.n), "precision_yes": share(right.hits, right.called),
             "recall_yes": share(right.hits, right.yes), "auc": auc, "majority_share": share(max(right.yes, right.n - right.yes), right.n),
             "train_log_loss": fit.loss or 0.0, "constant_log_loss": constant, "train_rows": float(fit.n), "test_rows": float(right.n)}
    return train.sparkSession.createDataFrame(list(found.items()), "metric string, value double")


def game_hit_classification(spark: SparkSession, base_dir: str, folder: str | None = None, seed: int = 17) -> DataFrame:
    """Predict from catalogue facts whether a game sells over 100,000 copies, and measure how far the model can be trusted.

    All rows of a title are on one side of the 80/20 split.  Categories become
    the log odds of a hit among the training rows with the same value; a
    logistic regression weighs them with year and score.  Metrics of the test
    rows stand beside the share of the commoner class, and the training loss
    beside that of always predicting the training share.  ``folder`` receives
    the encoder's tables, the model and the test predictions.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    from cauce.operators.encoding import RateEncoder
    from cauce.operators.features import named_vector
    from cauce.session import cut_lineage, publish, workspace

    folder = folder or workspace(spark, "game-hit-model")
    rows = game_hit_table(spark, base_dir, f"{folder}/input").select(
        "title_key", *CATEGORIES, "user_score", (F.col("sold_100k") == "Yes").cast("int").alias("label"),
        # Years count in decades from 2000, so that weights have a similar size.
        F.coalesce((F.col("release_year") - 2000) / 10, F.lit(0.0)).alias("year"), F.col("release_year").isNotNull().cast("int").alias("year_known"),
        uniform(seed, "title_key").alias("_draw"), F.floor(uniform(seed + 1, "title_key") * 5).cast("int").alias("fold"))
    train, test = rows.where("_draw < 0.8"), rows.where("_draw >= 0.8")
    encoder = RateEncoder(CATEGORIES, "label", "fold").fit(train, f"{folder}/encoder")

    def prepared(part: DataFrame, training: bool) -> DataFrame:
        encoded = encoder.transform(part, training)
        return cut_lineage(encoded.select("title_key", "console", "label", named_vector({c: F.col(c) for c in HIT_FEATURES})))

    known, new = prepared(train, True), prepared(test, False)
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        # Without both classes there is nothing to learn but the share itself.
        judged = [part.withColumn("chance", F.lit(float(share or 0.0))) for part in (known, new)]
    else:
        model = LogisticRegression(maxIter=200, tol=1e-9).fit(known)
        model.write().save(f"{folder}/model")
        judged = [model.transform(part).withColumn("chance", F.get(vector_to_array("probability"), F.lit(1))) for part in (known, new)]
    publish(judged[1].select("title_key", "console", "label", "chance"), "predictions", f"{folder}/predictions")
    return hit_metrics(*judged)
