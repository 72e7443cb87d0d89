"""Intermediate tables that are read more than once.

They go to the folder named by ``spark.checkpoint.dir``, which every executor
can reach, so a lost executor costs a re-read and not a re-computation.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Paths of the tables stored so far in the innermost ``passing_tables`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private one only on a single machine."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored within the block when it ends, but for those stored to ``last``."""
    paths: list[str] = []
    outer = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in paths:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def stored(rows: DataFrame, name: str, last: bool = False) -> DataFrame:
    """Write ``rows`` once as Parquet in the shared folder and return the written table."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    if not last and (passing := _passing.get()) is not None:
        passing.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_side(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Ask Spark to broadcast ``rows``, a stored table of a few numbers each, if there are ``most`` or fewer.

    Beyond that the join shuffles both sides as usual.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
