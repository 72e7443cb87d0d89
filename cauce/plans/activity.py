"""Athlete roster and device activity logs (runs and swims).

The logs are the largest inputs and one athlete can hold a large share of
them, so every job reduces rows per (email, day) with a partial aggregate
before any join: the join then moves at most one row per athlete-day, and
the hot athlete's rows are folded map-side instead of in one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions.dates import parse_date, utc_date
from cauce.operators import cleaning, histograms, stats
from cauce.operators.ordering import top_n_per_group
from cauce.sources.tables import read_table
from cauce.sources.versions import read_version, write_version

RUN, SWIM = "Correr", "Nadar"
LOG_COLUMNS = ("email", "heart_rate", "distance_m", "active_minutes", "session_date", "synced_at")
MARATHON_M = 42_195


def read_logs(spark: SparkSession, base_dir: str, columns=LOG_COLUMNS) -> DataFrame:
    """Both logs as one table tagged with ``sport`` (Correr for runs, Nadar for
    swims), keeping only the requested shared columns."""
    runs = read_table(spark, base_dir, "run_log")
    swims = read_table(spark, base_dir, "swim_log")
    cleaning.require_columns(runs, columns, "run_log")
    cleaning.require_columns(swims, columns, "swim_log")
    return cleaning.union_strict([runs.select(F.lit(RUN).alias("sport"), *columns),
                                  swims.select(F.lit(SWIM).alias("sport"), *columns)])


def daily_totals(log: DataFrame, keys=("email",)) -> DataFrame:
    """Per (keys…, session_date): day_sum of non-null distances, day_rows (all
    rows, null distances included) and day_avg = day_sum / day_rows.  Groups
    with a null key, date or day_sum are dropped."""
    keys = list(keys)
    dated = log.withColumn("session_date", parse_date("session_date"))
    days = (dated.groupBy(*keys, "session_date")
            .agg(F.sum(F.col("distance_m").cast("long")).alias("day_sum"),
                 F.count(F.lit(1)).alias("day_rows")))
    return (days.withColumn("day_avg", F.col("day_sum") / F.col("day_rows"))
            .dropna(subset=[*keys, "session_date", "day_sum"]))


@dataclass
class LeaderboardResult:
    leaderboard: DataFrame
    roster_report: DataFrame


def activity_leaderboard_job(spark: SparkSession, base_dir: str, n: int = 5, ascending: bool = False) -> LeaderboardResult:
    """Top ``n`` athletes per country by total distance over runs and swims,
    with the sum of their daily averages.

    The roster drops incomplete rows (the report counts them) and exact
    repeats; logs count as given.  Athletes are grouped by (full_name,
    country) as the roster writes them.  ``ascending=True`` ranks the
    smallest totals instead.
    """
    roster_raw = read_table(spark, base_dir, "athletes")
    cleaning.require_columns(roster_raw, ["email", "full_name", "country"], "athletes")
    report = cleaning.row_loss_report(roster_raw)
    roster = cleaning.drop_incomplete(roster_raw).dropDuplicates()
    days = daily_totals(read_logs(spark, base_dir, ("email", "distance_m", "session_date")), ("sport", "email"))
    joined = days.join(roster, "email")
    totals = (joined.groupBy("full_name", "country")
              .agg(F.sum("day_sum").cast("long").alias("total_distance_m"),
                   F.sum("day_avg").alias("sum_daily_avg")))
    order = F.col("total_distance_m").asc() if ascending else F.col("total_distance_m").desc()
    top = top_n_per_group(totals, "country", [order, F.col("full_name").asc()], n)
    return LeaderboardResult(top.select("full_name", "country", "total_distance_m", "sum_daily_avg"), report)


def activity_leaderboard(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """The leaderboard; how many roster rows the clean-up cost is written to
    ``report_dir``, or to a fresh folder under the shared checkpoint folder."""
    from cauce.session import publish

    job = activity_leaderboard_job(spark, base_dir)
    publish(job.roster_report, "roster-loss", report_dir)
    return job.leaderboard


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per email as written; rows sharing an email are copies."""
    athletes = read_table(spark, base_dir, "athletes")
    return athletes.groupBy("email").agg(F.first("full_name", ignorenulls=False).alias("full_name"),
                                         F.first("country", ignorenulls=False).alias("country"))


def marathon_runners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster athletes with at least one run of 42,195 m or more."""
    runs = read_table(spark, base_dir, "run_log").where(F.col("distance_m") >= MARATHON_M).select("email")
    return roster(spark, base_dir).join(runs, "email", "left_semi")


def athlete_cumulative_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete and session day, that day's run distance and the running
    total up to it.  The window runs per email over at most one row per day."""
    runs = read_table(spark, base_dir, "run_log").where(F.col("email").isNotNull() & F.col("distance_m").isNotNull())
    days = (runs.withColumn("session_date", parse_date("session_date")).where(F.col("session_date").isNotNull())
            .groupBy("email", "session_date").agg(F.sum(F.col("distance_m").cast("long")).alias("day_distance")))
    w = F.sum("day_distance").over(
        Window.partitionBy("email").orderBy("session_date").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("email", "session_date", "day_distance", w.cast("long").alias("cumulative_distance"))


def heart_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_logs(spark, base_dir, ("heart_rate",)).where(F.col("heart_rate").isNotNull())


def heart_rate_ecdf(spark: SparkSession, base_dir: str) -> DataFrame:
    # Heart rates take a few hundred values per sport: one window per sport is bounded.
    return stats.empirical_cdf(heart_rates(spark, base_dir), "heart_rate", ["sport"], buckets=None)


def heart_rate_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    return histograms.histogram_fixed(heart_rates(spark, base_dir), "heart_rate", bins, ["sport"])


def heart_rate_stem_leaf(spark: SparkSession, base_dir: str) -> DataFrame:
    return histograms.stem_leaf(heart_rates(spark, base_dir), "heart_rate", ["sport"])


RACE_EDGES = (0, 1000, 2000, 5000, 10000, 21097, 42195, 60000)


def run_distance_histogram_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "run_log").select("distance_m")
    out = histograms.histogram_edges(runs, "distance_m", RACE_EDGES)
    return out.select("bin", F.col("lo").cast("long").alias("lo"), F.col("hi").cast("long").alias("hi"),
                      "n", "density")


def run_distance_skewness(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.sample_skewness(read_logs(spark, base_dir, ("distance_m",)), "distance_m", ["sport"])


def run_distance_jarque_bera(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.jarque_bera(read_logs(spark, base_dir, ("distance_m",)), "distance_m", ["sport"])


def swim_run_heart_rate_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "run_log").select("heart_rate")
    swims = read_table(spark, base_dir, "swim_log").select("heart_rate")
    out = stats.ks_two_sample(runs, swims, "heart_rate")
    return out.select(F.col("n_a").alias("n_run"), F.col("n_b").alias("n_swim"), "d", "p_value")


LAG_BUCKETS = (("negative", None, -1), ("0", 0, 0), ("1", 1, 1), ("2-3", 2, 3), ("4-7", 4, 7),
               ("8-30", 8, 30), ("31+", 31, None))


def sync_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per sport by days between the session and its sync (UTC dates)."""
    logs = read_logs(spark, base_dir, ("session_date", "synced_at"))
    lag = F.date_diff(utc_date("synced_at"), parse_date("session_date"))
    bucket = F.when(lag.isNull(), F.lit("unparsed"))
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        bucket = bucket.when(cond, F.lit(name))
    counted = logs.groupBy("sport", bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("sport").agg(F.sum("n").alias("__t"))
    return counted.join(totals, "sport").select("sport", "lag_bucket", "n", (F.col("n") / F.col("__t")).alias("share"))


def distinct_athletes_approx(spark: SparkSession, base_dir: str, method: str = "exact") -> DataFrame:
    """Distinct active athletes per (country, month).

    ``method="exact"`` deduplicates (country, month, email) in a partial
    aggregate and counts; the shuffle carries distinct triples only.
    ``method="sketch"`` uses a HyperLogLog++ sketch (1% relative deviation)
    that shuffles fixed-size registers instead.
    """
    logs = read_logs(spark, base_dir, ("email", "session_date")).where(F.col("email").isNotNull())
    months = (logs.withColumn("month", F.date_format(parse_date("session_date"), "yyyy-MM"))
              .where(F.col("month").isNotNull()).select("email", "month").distinct())
    people = read_table(spark, base_dir, "athletes").select("email", "country").dropDuplicates()
    joined = months.join(people, "email")
    if method == "sketch":
        agg = F.approx_count_distinct("email", 0.01)
    else:
        agg = F.count_distinct("email")
    return joined.groupBy("country", "month").agg(agg.cast("double").alias("athletes_est"))


def heart_rate_approx_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (country, sport): row count and median heart rate.

    The logs are counted by athlete and heart rate before they meet the roster,
    so an athlete with very many rows is a few hundred rows there.  Heart rates
    take few distinct values, so the median of the counts is exact."""
    logs = read_logs(spark, base_dir, ("email", "heart_rate")).where("email is not null and heart_rate is not null")
    counts = logs.groupBy("sport", "email", "heart_rate").agg(F.count(F.lit(1)).alias("rows"))
    people = read_table(spark, base_dir, "athletes").select("email", "country").dropDuplicates()
    return counts.join(people, "email").groupBy("country", "sport").agg(
        F.sum("rows").alias("n"), F.percentile("heart_rate", 0.5, F.col("rows")).alias("median_est"))


def run_distance_approx_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per athlete: row count and approximate 50th, 90th and 99th percentile run
    distance.  Sketches merge map-side, so the heaviest athlete costs no more
    shuffle than any other."""
    runs = read_table(spark, base_dir, "run_log").where(F.col("email").isNotNull() & F.col("distance_m").isNotNull())
    q = runs.groupBy("email").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("email", "n", *[F.col("q")[i].cast("double").alias(name)
                                    for i, name in enumerate(("p50", "p90", "p99"))])


def merge_roster(target: DataFrame | None, export: DataFrame) -> DataFrame:
    """Upsert a roster export into the athlete table by email: emails in the
    export replace their rows, others are kept.  Re-running with the same
    export changes nothing."""
    incoming = export.groupBy("email").agg(F.first("full_name").alias("full_name"),
                                           F.first("country").alias("country"))
    if target is None:
        return incoming
    kept = target.join(incoming.select("email"), "email", "left_anti")
    return kept.unionByName(incoming)


def athlete_roster_merge(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the roster export into the athlete table at ``target`` (created
    when absent) and return the new table version."""
    from cauce.session import workspace

    target = target or f"{workspace(spark, 'athletes')}/table"
    return write_version(merge_roster(read_version(spark, target), read_table(spark, base_dir, "athletes")), target)
