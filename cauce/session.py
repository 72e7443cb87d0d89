"""Session construction and shared working folders.

Jobs that persist intermediate tables, models or reports need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; only when it is unset (local runs and tests) does
``workspace`` create a private temporary folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "cauce", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE with skew
    handling, Arrow transfer and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one only on a single machine where none is set."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cauce-")
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint
    folder and return the checkpointed frame.

    The rows are persisted first so the checkpoint writes them without
    computing the input a second time; the persisted copy is released once
    the checkpoint exists.  Unlike cached blocks, the checkpoint survives
    the loss of executors.  Used before a result is read several times:
    model fitting, parsed documents.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def small_side(df: DataFrame, most: int = 100_000) -> DataFrame:
    """Materialise ``df``, a few numbers per group, and ask Spark to broadcast it if it has ``most`` rows or fewer.

    The other side of a join, raw rows on few keys, then stays where it is.
    With more groups the join shuffles as usual."""
    from pyspark.sql import functions as F

    held = cut_lineage(df)
    return F.broadcast(held) if held.count() <= most else held


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer
    partitions than that, so per-row Python work (document parsing, signal
    histograms) runs in parallel.  Large inputs already have many partitions
    and pass through untouched."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (at ``path``, or a fresh folder under the
    shared checkpoint folder) and return the written table."""
    spark = df.sparkSession
    target = path or f"{workspace(spark, name)}/table"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
