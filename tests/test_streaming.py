import datetime
import tempfile

from pyspark.sql import functions as F

from cauce.functions.dates import parse_date
from cauce.plans import activity as batch
from cauce.streaming import activity


def _fresh():
    return tempfile.mkdtemp(prefix="cauce-stream-test-")


def test_daily_stream_equals_batch_and_survives_restart(spark, small_dir):
    root = _fresh()
    activity.update_daily(spark, small_dir, f"{root}/partials", f"{root}/ck")
    first = activity.daily_totals_table(spark, f"{root}/partials")
    # A restart with nothing new must not double count.
    activity.update_daily(spark, small_dir, f"{root}/partials", f"{root}/ck")
    again = activity.daily_totals_table(spark, f"{root}/partials")
    ref = batch.daily_totals(batch.read_logs(spark, small_dir, ("email", "distance_m", "session_date")),
                             ("sport", "email"))
    cols = ["sport", "email", "session_date", "day_sum", "day_rows"]
    assert sorted(first.select(cols).collect()) == sorted(ref.select(cols).collect())
    assert sorted(again.select(cols).collect()) == sorted(first.select(cols).collect())


def test_activity_ingest_matches_distinct_valid_rows(spark, small_dir):
    root = _fresh()
    activity.ingest_activity(spark, small_dir, f"{root}/t", f"{root}/q", f"{root}/ck")
    activity.ingest_activity(spark, small_dir, f"{root}/t", f"{root}/q", f"{root}/ck")
    got = activity.read_activity(spark, f"{root}/t")
    total = 0
    for table, sport in activity.LOGS:
        raw = spark.read.parquet(f"{small_dir}/{table}.parquet").distinct()
        total += raw.count()
        valid = raw.where(F.col("email").isNotNull() & parse_date("session_date").isNotNull()
                          & F.col("distance_m").between(0, 200_000))
        mine = got.where(F.col("sport") == sport)
        assert mine.count() == valid.count()
    quarantined = spark.read.parquet(f"{root}/q/run_log").count() + spark.read.parquet(f"{root}/q/swim_log").count()
    assert got.count() + quarantined == total


def test_late_files_lose_no_row(spark, small_dir, tmp_path):
    """A log lands in three files, the oldest last, with one sent again."""
    rows = spark.read.parquet(f"{small_dir}/run_log.parquet")
    cuts = rows.selectExpr("percentile_approx(unix_micros(synced_at), array(0.33, 0.66))").first()[0]
    place = F.when(F.unix_micros("synced_at") > cuts[1], 0).when(F.unix_micros("synced_at") > cuts[0], 1).otherwise(2)
    run = lambda: activity.ingest_activity(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/ck")
    (tmp_path / "in").mkdir()
    for step in (0, 1, 2, 0):
        part = rows.where(place == step).toPandas()
        part["synced_at"] = part["synced_at"].astype("datetime64[us]")
        part.astype({c: "Int32" for c in ("heart_rate", "distance_m", "climb_m", "active_minutes")}).to_parquet(
            f"{tmp_path}/in/run_log-{len(list((tmp_path / 'in').iterdir()))}.parquet", index=False)
        run()
    held = activity.read_activity(spark, f"{tmp_path}/t").count() + spark.read.parquet(f"{tmp_path}/q/run_log").count()
    assert held == rows.distinct().count()


def test_late_rows_change_only_their_month(spark, tmp_path):
    """Made-up days in three batches; the second one is replayed after a half-written attempt."""
    folder, schema = f"{tmp_path}/days", "sport string, email string, session_date date, day_sum long, day_rows long"
    day = lambda month, n: datetime.date(2024, month, n)
    merge = lambda rows, number: activity.merge_days(spark.createDataFrame([("Correr", *r) for r in rows], schema), folder, number)
    read = lambda: sorted((r.email, r.session_date, r.day_sum, r.day_rows) for r in activity.current_days(spark, folder).collect())
    merge([("a", day(1, 5), 10, 2), ("b", day(2, 1), 7, 1), ("c", day(1, 6), None, 1)], 0)
    merge([("a", day(1, 5), 99, 9)], 1)
    merge([("a", day(1, 5), 5, 1), ("c", day(1, 6), 3, 1)], 1)
    merge([("d", day(3, 1), 1, 1)], 2)
    assert read() == [("a", day(1, 5), 15, 3), ("b", day(2, 1), 7, 1), ("c", day(1, 6), 3, 2), ("d", day(3, 1), 1, 1)]
    assert sorted(p.name for p in (tmp_path / "days" / "batch=1").glob("month=*")) == ["month=2024-01"]
