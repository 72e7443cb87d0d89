"""Load checks over the raw tables: sizes, missing values and rows that joins leave out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.operators.cleaning import is_missing, table_shape
from cauce.sources.tables import SCHEMAS, read_table, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column counts of each raw table, as its files have them."""
    return _union([table_shape(spark.read.parquet(table_path(base_dir, name)), name) for name in SCHEMAS])


def missing_values(rows: DataFrame, name: str) -> DataFrame:
    """Missing values (null or NaN) per column of one table, and the share of
    rows that dropping incomplete ones would lose.  One pass over the table."""
    incomplete = reduce(lambda a, b: a | b, [is_missing(rows, c) for c in rows.columns])
    counted = rows.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(~incomplete).alias("rows_after"),
                       F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(is_missing(rows, c)).alias("missing"))
                                 for c in rows.columns]).alias("columns"))
    lost = 100 * (1 - F.try_divide(F.col("rows_after").cast("double"), F.col("rows_before")))
    return (counted.select("rows_before", "rows_after", F.inline("columns"))
            .select(F.lit(name).alias("table_name"), "column_name", "missing", "rows_before", "rows_after",
                    lost.alias("percent_lost")))


def raw_table_quality(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """``missing_values`` of every raw table, written as one table."""
    from cauce.session import publish

    return publish(_union([missing_values(spark.read.parquet(table_path(base_dir, name)), name) for name in SCHEMAS]),
                   "table-quality", path)


def join_losses(facts: DataFrame, key: Column, amount: Column, others: DataFrame, other_key: Column,
                complete: Column) -> DataFrame:
    """(state, n, amount): how the rows of ``facts`` fare in a join with ``others``.

    States, the first that fits: no_key; matched (a complete row has the key);
    incomplete (only incomplete rows have it); variant (it would match but for
    letter case or outer spaces); unmatched.  ``facts`` is totalled by key
    before the join, so a frequent key is one row there."""
    def plain(name: str) -> Column:
        return F.trim(F.lower(F.col(name)))

    totals = facts.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum(F.nanvl(amount.cast("double"), F.lit(None))).alias("amount"))
    known = others.select(other_key.alias("key"), complete.alias("complete")).where("key is not null").groupBy("key").agg(
        F.max("complete").alias("complete"))
    variants = known.select(plain("key").alias("plain")).distinct().withColumn("variant", F.lit(True))
    state = (F.when(F.col("key").isNull(), "no_key").when(F.col("complete"), "matched")
             .when(~F.col("complete"), "incomplete").when(F.col("variant"), "variant").otherwise("unmatched"))
    return (totals.join(known, "key", "left").withColumn("plain", plain("key")).join(variants, "plain", "left")
            .groupBy(state.alias("state")).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))


def join_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the activity logs and the sales chart that the leaderboard and
    the catalogue join leave out, with the reason and the amount they carry."""
    athletes, catalog = read_table(spark, base_dir, "athletes"), read_table(spark, base_dir, "game_catalog")
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in athletes.columns])
    dated = F.col("title").isNotNull() & F.col("release_date").isNotNull()
    found = [join_losses(read_table(spark, base_dir, log), F.col("email"), F.col("distance_m"), athletes, F.col("email"),
                         known).withColumn("table_name", F.lit(log)) for log in ("run_log", "swim_log")]
    found.append(join_losses(read_table(spark, base_dir, "game_sales"), F.lower("game_title"), F.col("total_sales"), catalog,
                             F.lower("title"), dated).withColumn("table_name", F.lit("game_sales")))
    # Five rows a table at most by now.
    rows = F.sum("n").over(Window.partitionBy("table_name"))
    return _union(found).select("table_name", "state", "n", (F.col("n") / rows).alias("share"), "amount")
