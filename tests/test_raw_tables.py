"""Checks of what raw tables really hold."""

import pytest

from cauce.operators import stats
from cauce.operators.cleaning import MissingColumnsError
from cauce.plans import activity
from cauce.sources.tables import read_table


def test_a_missing_column_stops_the_leaderboard_by_name(spark, small_dir, tmp_path):
    for name in ("athletes", "swim_log", "run_log"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (rows.drop("distance_m") if name == "run_log" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingColumnsError, match="run_log.*distance_m"):
        activity.activity_leaderboard(spark, str(tmp_path))
    assert len(read_table(spark, str(tmp_path), "run_log").columns) == 6


def test_clean_up_report_is_written(spark, small_dir, tmp_path):
    activity.activity_leaderboard(spark, small_dir, f"{tmp_path}/report")
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.rows_before >= report.rows_after > 0 and report.percent_lost >= 0


def test_normality_of_one_value_is_unknown(spark):
    got = stats.binned_normality(spark.createDataFrame([(3.0,)], "x double"), "x").first()
    assert (got.n, got.sd, got.d, got.reject) == (1, None, None, None)
