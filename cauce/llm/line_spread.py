"""Remove boilerplate: lines that many different sites share.

How far a line has spread is the number of distinct sites that have it, not the
number of its copies.  Each line hash carries a HyperLogLog sketch of its
sites, merged by aggregation.  The sketch decides clear cases; lines whose
estimate lies near the threshold get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.storage import small_side, stored


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash(line: Column) -> Column:
    """Case and outer blanks don't tell lines apart; blank lines have no hash."""
    plain = F.trim(F.lower(line))
    return F.when(plain != "", F.xxhash64(plain))


def widespread_lines(pages: DataFrame, text: str, site: str, least_sites: int = 10, lg_k: int = 8) -> DataFrame:
    """Hashes of the lines that ``least_sites`` distinct sites or more have: one column, ``line_hash``."""
    error = 3 * 1.04 / 2 ** (lg_k / 2)
    lines = stored(
        pages.select(F.col(site).cast("string").alias("site"), F.explode(_lines(F.col(text))).alias("line"))
        .select("site", _hash(F.col("line")).alias("line_hash"))
        .where("line_hash is not null and site is not null"), "line-sites")
    spread = stored(lines.groupBy("line_hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites"))
                    .where(F.col("sites") >= least_sites * (1 - error)), "line-spread")
    sure = spread.where(F.col("sites") > least_sites * (1 + error)).select("line_hash")
    near = spread.where(F.col("sites") <= least_sites * (1 + error)).select("line_hash")
    exact = (lines.join(small_side(near), "line_hash").groupBy("line_hash").agg(F.count_distinct("site").alias("sites"))
             .where(F.col("sites") >= least_sites).select("line_hash"))
    return sure.union(exact)


def drop_widespread_lines(pages: DataFrame, key: str, text: str, site: str, least_sites: int = 10) -> DataFrame:
    """Texts without boilerplate: key, text, n_lines and n_removed.

    Null texts stay null, and blank lines stay.  Rows without a site keep the
    right to be cleaned but don't count as a site.  Rows with a repeated key or
    none are cleaned one by one.
    """
    common = stored(widespread_lines(pages, text, site, least_sites), "boilerplate")
    rows = pages.select(F.xxhash64(key, text).alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    hit = (rows.select("_row", F.explode(F.array_distinct(F.transform(_lines(F.col("_text")), _hash))).alias("line_hash"))
           .join(common, "line_hash").groupBy("_row").agg(F.collect_set("line_hash").alias("_bad")))
    kept = F.when(F.col("_bad").isNull(), _lines(F.col("_text"))).otherwise(
        F.filter(_lines(F.col("_text")), lambda x: ~F.coalesce(F.array_contains("_bad", _hash(x)), F.lit(False))))
    return (rows.join(hit, "_row", "left")
            .select("_key", "_text", kept.alias("_kept"), F.coalesce(F.size(_lines(F.col("_text"))), F.lit(0)).alias("n_lines"))
            .select(F.col("_key").alias(key), F.array_join("_kept", "\n").alias(text), "n_lines",
                    F.when(F.col("_text").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).alias("n_removed")))


def document_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that ten sources or more share."""
    return drop_widespread_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", "source")
