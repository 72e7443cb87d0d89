import pytest
from pyspark.sql import functions as F

from cauce.operators import cleaning
from cauce.plans import activity, activity_sql
from tests.compare import assert_same_rows

SQL_CASES = [
    (activity.activity_leaderboard, activity_sql.ACTIVITY_LEADERBOARD_SQL),
    (activity.marathon_runners, activity_sql.MARATHON_RUNNERS_SQL),
    (activity.athlete_cumulative_distance, activity_sql.ATHLETE_CUMULATIVE_DISTANCE_SQL),
    (activity.heart_rate_ecdf, activity_sql.HEART_RATE_ECDF_SQL),
    (activity.heart_rate_stem_leaf, activity_sql.HEART_RATE_STEM_LEAF_SQL),
    (activity.heart_rate_histogram, activity_sql.HEART_RATE_HISTOGRAM_SQL),
    (activity.run_distance_histogram_edges, activity_sql.RUN_DISTANCE_HISTOGRAM_EDGES_SQL),
    (activity.run_distance_skewness, activity_sql.RUN_DISTANCE_SKEWNESS_SQL),
    (activity.run_distance_jarque_bera, activity_sql.RUN_DISTANCE_JARQUE_BERA_SQL),
    (activity.sync_lag_profile, activity_sql.SYNC_LAG_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_ks_statistic_matches_sql(spark, sf_dir, duck):
    out = activity.swim_run_heart_rate_ks(spark, sf_dir)
    assert_same_rows(out.drop("p_value"), duck, activity_sql.SWIM_RUN_HEART_RATE_KS_SQL)
    p = out.first().p_value
    assert 0.0 <= p <= 1.0
    assert_same_rows(out, duck, activity_sql.SWIM_RUN_HEART_RATE_KS_FULL_SQL)


def test_leaderboard_laws(spark, sf_dir):
    out = activity.activity_leaderboard(spark, sf_dir)
    assert out.groupBy("country").count().where("count > 5").count() == 0
    report = activity.activity_leaderboard_job(spark, sf_dir).roster_report.first()
    assert report.rows_before >= report.rows_after > 0


def test_daily_totals_counts_null_distance_rows(spark):
    log = spark.createDataFrame([("a", 45, "2024-01-01"), ("a", None, "2024-01-01"), ("b", 32, "2024-01-01"),
                                 ("b", None, "2024-01-01"), ("c", 5, None), (None, 7, "2024-01-01")],
                                "email string, distance_m int, session_date string")
    got = {r.email: (r.day_sum, r.day_rows, r.day_avg) for r in activity.daily_totals(log).collect()}
    assert got == {"a": (45, 2, 22.5), "b": (32, 2, 16.0)}


def test_union_rejects_mismatched_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, "y")], "id int, other string")
    assert cleaning.union_strict([a, a]).count() == 2
    with pytest.raises(cleaning.MissingColumnsError):
        cleaning.union_strict([a, b])


def test_require_columns_names_missing(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(cleaning.MissingColumnsError, match="email"):
        cleaning.require_columns(df, ["id", "email"])


def test_drop_incomplete_fixture(spark):
    df = spark.createDataFrame([(1, 43, 100), (2, None, 200), (3, 23, 300), (4, None, None)], "a int, b int, c int")
    assert sorted(r.a for r in cleaning.drop_incomplete(df).collect()) == [1, 3]
