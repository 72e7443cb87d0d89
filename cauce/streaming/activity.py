"""Activity logs as streams: a validated activity table with quarantine, and
a table of per-athlete daily totals that late rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.functions.dates import parse_date
from cauce.session import cut_lineage
from cauce.sources.tables import SCHEMAS
from cauce.streaming.sinks import read_batches, read_table_dir, write_batch

LOGS = (("run_log", "Correr"), ("swim_log", "Nadar"))
MAX_DISTANCE_M = 200_000

ACTIVITY_SCHEMA = ("sport string, email string, session_date date, distance_m int, heart_rate int, "
                   "active_minutes int, synced_at timestamp")
QUARANTINE_SCHEMA = "sport string, reason string, row string"
DAILY_SCHEMA = "sport string, email string, session_date date, day_sum bigint, day_rows bigint"


def log_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """One log read as a stream with its declared schema from the Parquet files
    named ``<table>*.parquet`` in ``source_dir``."""
    return (spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", f"{table}*.parquet")
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def rejection_reason() -> F.Column:
    parsed = parse_date("session_date")
    d = F.col("distance_m")
    return (F.when(F.col("email").isNull(), "null_email")
            .when(parsed.isNull(), "unparsed_date")
            .when(d.isNull(), "null_distance")
            .when((d < 0) | (d > MAX_DISTANCE_M), "distance_out_of_range"))


def ingest_activity(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                    checkpoint_dir: str) -> None:
    """Run both log streams until the available files are consumed.

    Valid rows append to ``table_dir``; others go to ``quarantine_dir`` with
    the first failed check.  Exact repeats of a row are dropped, in the batch
    and against what either table holds for the same sync months, so files may
    land in any order and a late one loses nothing.  Re-running resumes from
    the checkpoint.
    """
    for table, sport in LOGS:
        stream = log_stream(spark, source_dir, table)
        cols = stream.columns

        def sink(batch: DataFrame, batch_id: int, sport=sport, table=table, cols=cols):
            row = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
            rows = batch.dropDuplicates(cols).select(
                *cols, F.sha2(row, 256).alias("row_key"), F.date_format("synced_at", "yyyy-MM").alias("synced_month"))
            months = [r[0] for r in rows.select("synced_month").distinct().collect()]
            for folder, schema in ((f"{table_dir}/{table}", ACTIVITY_SCHEMA), (f"{quarantine_dir}/{table}", QUARANTINE_SCHEMA)):
                # A replayed batch must not meet its own first attempt.
                held = read_batches(spark, folder, f"{schema}, row_key string, batch int, synced_month string")
                seen = held.where((F.col("batch") != batch_id) & F.col("synced_month").isin(months)).select("row_key")
                rows = rows.join(seen, "row_key", "left_anti")
            tagged = rows.withColumn("__reason", rejection_reason())
            valid = tagged.where(F.col("__reason").isNull()).select(
                F.lit(sport).alias("sport"), "email", parse_date("session_date").alias("session_date"),
                "distance_m", "heart_rate", "active_minutes", "synced_at", "row_key", "synced_month")
            bad = tagged.where(F.col("__reason").isNotNull()).select(
                F.lit(sport).alias("sport"), F.col("__reason").alias("reason"),
                F.to_json(F.struct(*cols)).alias("row"), "row_key", "synced_month")
            write_batch(valid, f"{table_dir}/{table}", batch_id, "synced_month")
            write_batch(bad, f"{quarantine_dir}/{table}", batch_id, "synced_month")

        query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/{table}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def read_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    parts = [read_table_dir(spark, f"{table_dir}/{t}", ACTIVITY_SCHEMA) for t, _ in LOGS]
    return parts[0].unionByName(parts[1])


def current_days(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The daily totals of one log as its latest batch left them, or as they were ``before`` a batch.

    Each month counts as the last batch wrote it; older copies aren't read."""
    held = read_batches(spark, folder, f"{DAILY_SCHEMA}, month string, batch int")
    if before is not None:
        held = held.where(F.col("batch") < before)
    latest = held.groupBy("month").agg(F.max("batch").alias("batch")).collect()
    copies = [f"{row['month']}/{row['batch']}" for row in latest]
    return held.where(F.concat_ws("/", "month", "batch").isin(copies)).drop("batch")


def merge_days(changes: DataFrame, folder: str, batch_id: int) -> None:
    """Add ``changes`` (totals by athlete and day) to the daily table in ``folder``.

    Only the months that hold changed days are read and written again.  A
    replayed batch starts from what the batches before it left, so nothing
    counts twice."""
    changes = changes.withColumn("month", F.date_format("session_date", "yyyy-MM"))
    months = [row[0] for row in changes.select("month").distinct().collect()]
    held = current_days(changes.sparkSession, folder, before=batch_id).where(F.col("month").isin(months))
    merged = (held.unionByName(changes).groupBy("sport", "email", "session_date", "month")
              .agg(F.sum("day_sum").alias("day_sum"), F.sum("day_rows").alias("day_rows")))
    write_batch(merged, folder, batch_id, "month")


def update_daily(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Merge each micro-batch of both logs into the daily table by sport, athlete and day.

    A late row changes its day like any other, so no row is dropped for
    lateness and no state is kept between batches."""
    for table, sport in LOGS:
        stream = log_stream(spark, source_dir, table)

        def sink(batch: DataFrame, batch_id: int, sport=sport, table=table):
            changes = (batch.select(F.lit(sport).alias("sport"), "email",
                                    parse_date("session_date").alias("session_date"), "distance_m")
                       .where(F.col("email").isNotNull() & F.col("session_date").isNotNull())
                       .groupBy("sport", "email", "session_date")
                       .agg(F.sum(F.col("distance_m").cast("long")).alias("day_sum"),
                            F.count(F.lit(1)).alias("day_rows")))
            merge_days(cut_lineage(changes), f"{table_dir}/{table}", batch_id)

        query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/{table}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def daily_totals_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily table of both logs; days without any known distance are left out."""
    days = current_days(spark, f"{table_dir}/{LOGS[0][0]}").unionByName(current_days(spark, f"{table_dir}/{LOGS[1][0]}"))
    return (days.where(F.col("day_sum").isNotNull()).drop("month")
            .withColumn("day_avg", F.col("day_sum") / F.col("day_rows")))


def activity_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both logs from ``base_dir`` into a fresh activity table and
    return it."""
    from cauce.session import workspace

    root = workspace(spark, "activity-ingest")
    ingest_activity(spark, base_dir, f"{root}/activity", f"{root}/quarantine", f"{root}/checkpoints")
    return read_activity(spark, f"{root}/activity")


def daily_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    from cauce.session import workspace

    root = workspace(spark, "daily-activity")
    update_daily(spark, base_dir, f"{root}/days", f"{root}/checkpoints")
    return daily_totals_table(spark, f"{root}/days")
