"""Game catalogue and sales chart: cleaning ETL, profile and latest-snapshot
merge."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.functions.dates import CATALOG_DATE_FORMATS, parse_date
from cauce.operators import cleaning
from cauce.sources.tables import read_table
from cauce.sources.versions import read_version, write_version

NOT_SPECIFIED = "Not Specified"
CATALOG_COLUMNS = ("title", "release_date", "developer", "publisher", "genres", "product_rating", "user_score",
                   "user_ratings_count", "platforms_info")


def fill_catalog(catalog: DataFrame) -> DataFrame:
    """Fill text gaps with 'Not Specified' and scores with the mean score."""
    cleaning.require_columns(catalog, ["title", "release_date", "genres", "publisher", "product_rating", "user_score"],
                             "game_catalog")
    filled = cleaning.fill_constant(catalog, {"genres": NOT_SPECIFIED, "publisher": NOT_SPECIFIED,
                                              "product_rating": NOT_SPECIFIED})
    return cleaning.fill_mean(filled, "user_score")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Fill gaps, drop rows without a title or release date, then parse the
    date (rows whose date does not parse stay, with a null date)."""
    kept = fill_catalog(catalog).dropna(subset=["title", "release_date"])
    return kept.withColumn("release_date", parse_date("release_date", CATALOG_DATE_FORMATS))


def fill_sales(sales: DataFrame) -> DataFrame:
    cleaning.require_columns(sales, ["game_title", "console", "genre", "game_publisher", "total_sales"], "game_sales")
    return cleaning.fill_constant(sales, {"console": NOT_SPECIFIED, "genre": NOT_SPECIFIED,
                                          "game_publisher": NOT_SPECIFIED})


def clean_sales(sales: DataFrame) -> DataFrame:
    return cleaning.drop_incomplete(fill_sales(sales), ["game_title", "total_sales"])


def join_catalog_sales(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Inner join on the (lower-cased) title; repeats on either side multiply."""
    joined = sales.join(catalog, sales["game_title"] == catalog["title"])
    return joined.select(sales["game_title"], sales["console"], sales["game_publisher"].alias("publisher"),
                         catalog["release_date"], catalog["genres"].alias("genre"),
                         catalog["product_rating"].alias("rating"), catalog["user_score"], sales["total_sales"])


def parquet_stage(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Stage tables as Parquet under ``folder`` and read them back, cutting the
    lineage between ETL stages."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")
    return stage


def jdbc_stage(url: str, properties: dict | None = None) -> Callable[[DataFrame, str], DataFrame]:
    """Stage tables in a database over JDBC (overwrite, then read back)."""
    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.jdbc(url=url, table=name, mode="overwrite", properties=properties or {})
        return df.sparkSession.read.jdbc(url=url, table=name, properties=properties or {})
    return stage


@dataclass
class CatalogEtlResult:
    result: DataFrame
    catalog_nulls_before: DataFrame
    catalog_nulls_after: DataFrame
    sales_nulls_before: DataFrame
    sales_nulls_after: DataFrame


def catalog_sales_etl(catalog: DataFrame, sales: DataFrame,
                      stage: Callable[[DataFrame, str], DataFrame] | None = None) -> CatalogEtlResult:
    """Clean both inputs, lower-case their text, stage them, join on title and
    publish the eight-column table through the same ``stage`` sink."""
    cat = cleaning.lowercase_strings(clean_catalog(catalog))
    sal = cleaning.lowercase_strings(clean_sales(sales))
    if stage is not None:
        cat = stage(cat, "catalog_staged")
        sal = stage(sal, "sales_staged")
    result = join_catalog_sales(cat, sal)
    if stage is not None:
        result = stage(result, "catalog_sales")
    reports = {"catalog_nulls_before": cleaning.null_profile(catalog),
               "catalog_nulls_after": cleaning.null_profile(fill_catalog(catalog)),
               "sales_nulls_before": cleaning.null_profile(sales),
               "sales_nulls_after": cleaning.null_profile(fill_sales(sales))}
    if stage is not None:
        reports = {name: stage(report, name) for name, report in reports.items()}
    return CatalogEtlResult(result, **reports)


def game_catalog_etl(spark: SparkSession, base_dir: str, staging_dir: str | None = None) -> DataFrame:
    """The ETL with both inputs and the result staged as Parquet tables."""
    from cauce.session import workspace

    stage = parquet_stage(staging_dir or workspace(spark, "catalog-etl"))
    return catalog_sales_etl(read_table(spark, base_dir, "game_catalog"),
                             read_table(spark, base_dir, "game_sales"), stage).result


def main(argv: list[str] | None = None) -> int:
    """``python -m cauce.plans.games <tables_dir> <staging_dir>``: run the ETL,
    staging in Parquet, and exit non-zero when any stage fails."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: python -m cauce.plans.games <tables_dir> <staging_dir>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.getOrCreate()
    try:
        out = catalog_sales_etl(read_table(spark, args[0], "game_catalog"), read_table(spark, args[0], "game_sales"),
                                parquet_stage(args[1]))
        out.result.count()
        return 0
    except Exception as exc:
        print(f"catalog ETL failed: {exc}", file=sys.stderr)
        return 1


def game_catalog_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and distinct counts per catalogue column, and rows per
    (product_rating, high-score flag), flag 'Yes' for a score of 8 or more."""
    cat = read_table(spark, base_dir, "game_catalog")
    aggs = []
    for c in CATALOG_COLUMNS:
        missing = cleaning.is_missing(cat, c)
        aggs.append(F.count_if(missing).alias(f"{c}__missing"))
        aggs.append(F.count_distinct(F.when(~missing, F.col(c))).alias(f"{c}__distinct"))
    wide = cat.agg(*aggs)
    rows = []
    for c in CATALOG_COLUMNS:
        for m in ("missing", "distinct"):
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(m).alias("measure"),
                                 F.lit(None).cast("string").alias("value"), F.col(f"{c}__{m}").alias("n")))
    counts = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    score = F.col("user_score")
    flag = F.when(score.isNotNull() & ~F.isnan(score) & (score >= 8), "Yes").otherwise("No")
    by_rating = (cat.groupBy(F.col("product_rating").alias("value"), flag.alias("flag"))
                 .agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit("product_rating").alias("column"), F.concat(F.lit("count_"), "flag").alias("measure"),
                         "value", "n"))
    from cauce.session import publish

    return publish(counts.unionByName(by_rating), "catalog-profile")


def catalog_score_nan_to_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = read_table(spark, base_dir, "game_catalog").select("title", "user_score")
    return cleaning.nan_to_zero(cat, "user_score")


SNAPSHOT_COLUMNS = ("game_title", "total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales", "critic_score")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (title_key, console): the latest snapshot, ties to the
    larger total_sales (null lowest), then the smallest img.

    ``min_by`` over an ordering struct is a mergeable aggregate, so the result
    does not depend on arrival order and repeats change nothing."""
    keyed = (snapshots
             .withColumn("title_key", F.lower("game_title"))
             .withColumn("last_update", F.try_to_date("last_update", "yyyy-MM-dd"))
             .where(F.col("title_key").isNotNull() & F.col("console").isNotNull() & F.col("last_update").isNotNull()))
    rank = F.struct(-F.unix_date("last_update"), F.col("total_sales").isNull().cast("int"),
                    -F.coalesce(F.col("total_sales"), F.lit(0.0)), F.col("img"))
    best = (keyed.groupBy("title_key", "console")
            .agg(F.min_by(F.struct("last_update", "img", *SNAPSHOT_COLUMNS), rank).alias("b")))
    return best.select("title_key", "console", "b.last_update", *[f"b.{c}" for c in SNAPSHOT_COLUMNS], "b.img")


def upsert_latest(target: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new snapshots into a latest-snapshot table: the newer one wins.

    The table keeps ``img``, which settles ties, so the order in which
    snapshots are merged doesn't matter."""
    fresh = incoming.select("img", "game_title", "console", "last_update", *SNAPSHOT_COLUMNS[1:])
    if target is not None:
        old = target.select("img", "game_title", "console",
                            F.date_format("last_update", "yyyy-MM-dd").alias("last_update"), *SNAPSHOT_COLUMNS[1:])
        fresh = old.unionByName(fresh)
    return latest_snapshots(fresh)


def game_sales_latest_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the sales snapshots into the latest-snapshot table at ``target``
    (created when absent) and return the new table version."""
    from cauce.session import workspace

    target = target or f"{workspace(spark, 'latest-sales')}/table"
    merged = upsert_latest(read_version(spark, target), read_table(spark, base_dir, "game_sales"))
    return write_version(merged, target).drop("img")


if __name__ == "__main__":
    sys.exit(main())
