"""Tables that are replaced as a whole, one numbered version at a time.

A version counts only once it is written completely (Spark then leaves a
``_SUCCESS`` file), so readers never see half a table and a crash never costs
the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the latest complete version; 0 when there is none yet."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return 0
    done = [0]
    for entry in files.listStatus(root):
        name = entry.getPath().getName()
        if name.startswith("version=") and files.exists(spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
            done.append(int(name.removeprefix("version=")))
    return max(done)


def read_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest version, or None when there is none yet; any other failure is raised."""
    number = latest_version(spark, folder)
    return spark.read.parquet(f"{folder}/version={number}") if number else None


def write_version(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows``, which may be read from the current version, as the next one and return it."""
    spark = rows.sparkSession
    path = f"{folder}/version={latest_version(spark, folder) + 1}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
