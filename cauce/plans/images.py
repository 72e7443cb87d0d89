"""Labelled grey images: minimum-error thresholding, quantisation and
naive Bayes classifiers (categorical and normal) fitted as tables."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators import pixel_bayes as pb
from cauce.operators import thresholding as th
from cauce.sources.tables import read_table

LEVELS = 256
PIXELS = 1024
T1, T2 = 8, 170


def images_with_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grey_images").where(F.col("pixels").isNotNull())


def pixel_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """(image_id, z, n) over the 256 grey levels."""
    return th.bin_counts(images_with_pixels(spark, base_dir), "image_id", F.col("pixels"), LEVELS)


def image_threshold_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return th.threshold_costs(pixel_bins(spark, base_dir), "image_id")


def image_min_error_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    best = images_with_pixels(spark, base_dir).select("image_id", th.threshold_udf(LEVELS)("pixels").alias("best"))
    return best.select("image_id", "best.threshold", F.col("best.threshold").cast("double").alias("lo"), "best.cost")


def binarize(pixels: Column, threshold: Column) -> Column:
    """Above the threshold → 255, below → 0, equal stays."""
    return F.transform(pixels, lambda x: F.when(x > threshold, 255).when(x < threshold, 0).otherwise(x))


def image_binarize(spark: SparkSession, base_dir: str) -> DataFrame:
    images = images_with_pixels(spark, base_dir).select(
        "image_id", "pixels", th.threshold_udf(LEVELS)("pixels")["threshold"].alias("threshold"))
    return images.select("image_id", "threshold", binarize(F.col("pixels"), F.col("threshold")).alias("pixels"))


def image_threshold_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between each histogram and its two-piece normal model at the
    optimal threshold."""
    fits = images_with_pixels(spark, base_dir).select("image_id", th.threshold_fit_udf(LEVELS)("pixels").alias("fit"))
    return fits.select("image_id", "fit.threshold", "fit.distance")


def image_three_level(spark: SparkSession, base_dir: str, t1: int = T1, t2: int = T2) -> DataFrame:
    imgs = images_with_pixels(spark, base_dir)
    px = F.col("pixels")
    n = F.size(px).cast("double")

    def share(cond):
        return F.try_divide(F.size(F.filter(px, cond)).cast("double"), n)

    return imgs.select("image_id",
                       F.transform(px, lambda x: F.when(x < t1, 0).when(x > t2, 255).otherwise(130)).alias("pixels"),
                       share(lambda x: x < t1).alias("low"), share(lambda x: (x > t1) & (x < t2)).alias("mid"),
                       share(lambda x: x > t2).alias("high"))


def image_three_class_moments(spark: SparkSession, base_dir: str, t1: int = T1, t2: int = T2) -> DataFrame:
    fits = images_with_pixels(spark, base_dir).select("image_id", th.pieces_udf(LEVELS, [t1, t2])("pixels").alias("fit"))
    regions = fits.select("image_id", "fit.p", "fit.mean", "fit.var", "fit.distance")
    return regions.select("image_id", F.posexplode(F.arrays_zip("p", "mean", "var")).alias("at", "region"), "distance").select(
        "image_id", (F.col("at") + 1).alias("region"), "region.p", "region.mean", "region.var", "distance")


# ---- naive Bayes -------------------------------------------------------------

def usable_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grey_images").where(F.size("pixels") == PIXELS)


def training_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_images(spark, base_dir).where((F.col("split") == "train") & F.col("label").isNotNull())


def test_images(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_images(spark, base_dir).where(F.col("split") == "test")


def class_priors(train: DataFrame) -> DataFrame:
    """(label, n, prior)."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("__t"))
    return counts.crossJoin(totals).select("label", "n", (F.col("n") / F.col("__t")).alias("prior"))


def long_pixels(images: DataFrame) -> DataFrame:
    """(label, pos, value) with one row per pixel."""
    return images.select("label", F.posexplode("pixels").alias("pos", "value"))


def value_counts(train: DataFrame) -> DataFrame:
    """(label, pos, value, n): images of each class with this grey value there; unseen cells have no row."""
    return long_pixels(train).groupBy("label", "pos", "value").agg(F.count(F.lit(1)).alias("n"))


def histogram_model(train: DataFrame) -> DataFrame:
    """(label, pos, value, n, p): frequency of each grey value per class
    and position, p = n ÷ images of the class; unseen cells have no row."""
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("__nc"))
    return value_counts(train).join(F.broadcast(sizes), "label").select(
        "label", "pos", "value", "n", (F.col("n") / F.col("__nc")).alias("p"))


def gaussian_model(train: DataFrame) -> DataFrame:
    """(label, pos, n, mu, sigma): sample deviation, null for n < 2."""
    return long_pixels(train).groupBy("label", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("value").cast("double")).alias("mu"),
        F.stddev_samp(F.col("value").cast("double")).alias("sigma"))


def histogram_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """(image_id, label, prediction): the class minimising Σ −ln p − ln prior,
    missing cells counting as p = 1e-5.  Null where there are no training images."""
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy("label").toPandas()
    labels = sizes["label"].to_numpy()
    counts = pb.packed_counts(value_counts(train), labels, ["n"], PIXELS)[0]
    n = sizes["n"].to_numpy()
    best = pb.classifier(test.sparkSession, labels, n[None], [(counts, n)], pb.histogram_costs)
    return test.select("image_id", "label", best("pixels", F.lit(0).cast("long"))[0].alias("prediction"))


def gaussian_predict(test: DataFrame, model: DataFrame, priors: DataFrame) -> DataFrame:
    """(image_id, prediction) minimising Σ (ln σ + ln √(2π) +
    (x − μ)²/(2σ²)) − ln prior, σ floored at 1e-3.  Each class's parameters
    travel as two 1,024-value arrays, so scoring needs no pixel shuffle."""
    sig = F.greatest(F.coalesce(F.col("sigma"), F.lit(pb.SIGMA_FLOOR)), F.lit(pb.SIGMA_FLOOR))
    arrays = (model.groupBy("label")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "mu", sig.alias("s")))).alias("__p"))
              .join(priors.select("label", "prior"), "label"))
    pairs = test.select("image_id", "pixels").crossJoin(F.broadcast(arrays))
    half_log_2pi = 0.5 * math.log(2 * math.pi)
    terms = F.zip_with("pixels", "__p", lambda x, m: F.log(m["s"]) + F.lit(half_log_2pi)
                       + F.pow(x.cast("double") - m["mu"], 2) / (2 * m["s"] * m["s"]))
    scores = pairs.select("image_id", "label",
                          (F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) - F.log("prior")).alias("score"))
    return scores.groupBy("image_id").agg(
        F.min_by("label", F.struct(F.round("score", 6), F.col("label"))).alias("prediction"))


def image_class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_priors(training_images(spark, base_dir))


def image_histogram_bayes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram_model(training_images(spark, base_dir))


def image_gaussian_bayes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    m = gaussian_model(training_images(spark, base_dir))
    return m.select("label", "pos", "n", "mu", F.when(F.col("n") >= 2, F.col("sigma")).alias("sigma"))


def image_histogram_bayes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram_predict(training_images(spark, base_dir), test_images(spark, base_dir))


def image_gaussian_bayes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    train = training_images(spark, base_dir)
    test = test_images(spark, base_dir)
    pred = gaussian_predict(test, gaussian_model(train), class_priors(train))
    return test.select("image_id", "label").join(pred, "image_id")


def image_class_pixel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed counts per (label, pos, value) beside the fitted normal curve
    scaled to the position's peak count.

    Mean and deviation come from the counts, at most 256 rows per class and position."""
    at = Window.partitionBy("label", "pos")
    n, value = F.col("n"), F.col("value").cast("double")
    counts = value_counts(training_images(spark, base_dir)).select(
        "*", F.sum("n").over(at).alias("images"), F.max("n").over(at).alias("peak"),
        (F.sum(n * value).over(at) / F.sum("n").over(at)).alias("mu"))
    off = F.pow(value - F.col("mu"), 2)
    spread = counts.withColumn("var", F.try_divide(F.sum(n * off).over(at), F.col("images") - 1))
    return spread.select("label", "pos", "value", "n", F.when(
        F.col("var") > 0, F.col("peak") * F.exp(-off / (2 * F.col("var")))).alias("fitted"))


def bhattacharyya_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the grey-level distributions of every pair of classes."""
    imgs = images_with_pixels(spark, base_dir).where(F.col("label").isNotNull())
    per_class = th.bin_counts(imgs, "label", F.col("pixels"), LEVELS).groupBy("label", "z").agg(F.sum("n").alias("n"))
    share = F.try_divide(F.col("n").cast("double"), F.sum("n").over(Window.partitionBy("label")))
    # One row per grey level holds all classes, so that pairs need no join.
    levels = (per_class.select("label", "z", share.alias("p"))
              .groupBy("z").agg(F.collect_list(F.struct("label", "p")).alias("classes")))
    pairs = (levels.select("classes", F.explode("classes").alias("a")).select("a", F.explode("classes").alias("b"))
             .where("a.label < b.label"))
    overlap = F.sum(F.sqrt(F.col("a.p") * F.col("b.p")))
    return (pairs.groupBy(F.col("a.label").alias("class_a"), F.col("b.label").alias("class_b")).agg(overlap.alias("__bc"))
            .select("class_a", "class_b", F.when(F.col("__bc") > 0, -F.log("__bc")).alias("distance")))


def corrupt(pixels: Column, image_id: Column, seed: int, p0: float = 0.3, p1: float = 0.6) -> Column:
    """Force pixels to 0 with probability p0, then to 255 with probability p1
    (255 wins), by two independent draws per (image, position) that do not
    depend on partitioning."""
    from cauce.functions.random import fast_uniform

    def one(x, i):
        to_white = fast_uniform(seed, image_id, i, F.lit(1)) < p1
        to_black = fast_uniform(seed, image_id, i, F.lit(0)) < p0
        return F.when(to_white, 255).when(to_black, 0).otherwise(x)

    return F.transform(pixels, one)


def image_corruption(spark: SparkSession, base_dir: str, seed: int = 7, p0: float = 0.3, p1: float = 0.6) -> DataFrame:
    imgs = images_with_pixels(spark, base_dir)
    return imgs.select("image_id", "label", corrupt(F.col("pixels"), F.col("image_id"), seed, p0, p1).alias("pixels"))


# ---- networks and model comparison ------------------------------------------

def image_digit_network(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = 42,
                        max_iter: int = 100) -> DataFrame:
    """Feed-forward network 1024-512-512-10 on pixel ÷ 255, trained on the
    'train' split; test accuracy, mean cross-entropy and test row count."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from cauce.operators.evaluation import log_loss
    from cauce.operators.networks import fit_network
    from cauce.session import cut_lineage, workspace

    def prepared(df):
        return df.where(F.col("label").isNotNull()).select(
            "image_id", F.col("label").cast("double").alias("label"),
            array_to_vector(F.transform("pixels", lambda x: x / 255.0)).alias("features"))

    train = cut_lineage(prepared(training_images(spark, base_dir)))
    test = cut_lineage(prepared(test_images(spark, base_dir)))
    model = fit_network(train, [PIXELS, 512, 512, 10], max_iter, seed)
    model.write().overwrite().save(model_dir or f"{workspace(spark, 'digit-network')}/model")
    pred = model.transform(test).withColumn("__p", vector_to_array("probability"))
    p_true = F.element_at(F.col("__p"), F.col("label").cast("int") + 1)
    summary = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                       log_loss(pred, "label", p_true).alias("log_loss"),
                       F.count(F.lit(1)).cast("double").alias("test_rows"))
    return summary.select(F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
          for m in ("accuracy", "log_loss", "test_rows")])).alias("x")).select("x.*")


def holdout_accuracies(images: DataFrame, rounds: int, seed: int, at_once: int = 5) -> DataFrame:
    """(model, round, accuracy) of both naive Bayes models over seeded 70/30 splits, 63 at most.

    One pass over the pixels counts for all rounds.  Then each pass over the images scores ``at_once`` rounds,
    whose packed counts take about 10 MB a round with ten classes.
    """
    from cauce.functions.random import uniform
    from cauce.session import cut_lineage, spread

    spark = images.sparkSession
    trains = [F.when(uniform(seed, F.lit(r), "image_id") < 0.7, F.lit(1 << r)).otherwise(0) for r in range(rounds)]
    marked = spread(images.select("label", "pixels", reduce(add, trains).cast("long").alias("trains")))
    cells = cut_lineage(pb.counts_by_fit(marked, "trains", rounds))
    classes = pb.sizes_by_fit(marked, "trains", rounds).orderBy("label").toPandas()
    labels, sizes = classes["label"].to_numpy(), classes.drop(columns="label").to_numpy().T
    scored = []
    for first in range(0, rounds, at_once):
        some = range(first, min(first + at_once, rounds))
        counts = pb.packed_counts(cells, labels, [f"n{r}" for r in some], PIXELS)
        histogram = pb.classifier(spark, labels, sizes[some], list(zip(counts, sizes[some])), pb.histogram_costs)
        normal = pb.classifier(spark, labels, sizes[some], [pb.normal_parameters(c) for c in counts], pb.normal_costs)
        held_out = F.shiftright("trains", first)
        both = marked.select("label", histogram("pixels", held_out).alias("histogram"),
                             normal("pixels", held_out).alias("gaussian"))
        scored.append(both.select("label", F.posexplode(F.arrays_zip("histogram", "gaussian")).alias("at", "called"))
                      .select((F.col("at") + first).alias("round"), "label", F.explode(F.create_map(
                          F.lit("histogram"), "called.histogram", F.lit("gaussian"), "called.gaussian"))
                          .alias("model", "prediction")))
    return (reduce(DataFrame.unionByName, scored).where("prediction is not null").groupBy("model", "round")
            .agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")))


def bayes_classifier_comparison(spark: SparkSession, base_dir: str, rounds: int = 30, seed: int = 99,
                                out_dir: str | None = None) -> DataFrame:
    """Both naive Bayes models over ``rounds`` seeded 70/30 splits.

    Outputs mean and population deviation of accuracy per model, the two-sample
    KS statistic and p-value between the accuracy samples, Jarque-Bera per model
    and the one-way F across the two; per-round accuracies are stored.
    """
    from cauce.operators import stats
    from cauce.session import workspace

    rows = usable_images(spark, base_dir).where(F.col("label").isNotNull())
    acc = holdout_accuracies(rows, rounds, seed)
    path = f"{out_dir or workspace(spark, 'bayes-rounds')}/accuracies"
    acc.write.mode("overwrite").parquet(path)
    acc = spark.read.parquet(path)
    per_model = acc.groupBy("model").agg(F.avg("accuracy").alias("mean_accuracy"),
                                         F.stddev_pop("accuracy").alias("sd_accuracy"))
    jb = stats.jarque_bera(acc, "accuracy", ["model"]).select("model", F.col("jb").alias("jb_statistic"))
    ks = stats.ks_two_sample(acc.where("model = 'histogram'"), acc.where("model = 'gaussian'"), "accuracy", buckets=None)
    anova = stats.anova_oneway(acc, "accuracy", "model")
    model_rows = per_model.join(jb, "model").select("model", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
          for m in ("mean_accuracy", "sd_accuracy", "jb_statistic")])).alias("x")).select("model", "x.*")
    both = ks.crossJoin(anova.select(F.col("f").alias("anova_f"))).select(F.explode(F.array(
        F.struct(F.lit("ks_statistic").alias("metric"), F.col("d").alias("value")),
        F.struct(F.lit("ks_p").alias("metric"), F.col("p_value").alias("value")),
        F.struct(F.lit("anova_f").alias("metric"), F.col("anova_f").alias("value")))).alias("x")).select(
        F.lit("both").alias("model"), "x.*")
    return model_rows.unionByName(both)
