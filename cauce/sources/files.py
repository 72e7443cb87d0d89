"""File sinks and readers for reports and staging: CSV, Parquet tables, JDBC."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report_csv(df: DataFrame, path: str, order=None) -> None:
    """Write a small report as one CSV file with a header, rows in ``order``.

    A sort followed by ``coalesce(1)`` concatenates the sorted partitions in
    order, so the single output file keeps the global order.  Reports are
    aggregates (one row per product or register), never raw data.
    """
    out = df.orderBy(*order) if order else df
    out.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ",") -> DataFrame:
    """CSV with a declared schema bound by position."""
    return spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep).csv(path)


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table, split over ``partitions`` range queries on a numeric
    column when one is given."""
    props = properties or {}
    if partition_column:
        return spark.read.jdbc(url=url, table=table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url=url, table=table, properties=props)


class SchemaRegistry:
    """Pick a declared schema by the first registered name found in a path,
    in registration order; an unknown path fails."""

    def __init__(self, entries: list[tuple[str, T.StructType]]):
        self.entries = list(entries)

    def schema_for(self, path: str) -> T.StructType:
        for name, schema in self.entries:
            if name in path:
                return schema
        raise KeyError(f"no schema registered for {path!r}")

    def read(self, spark: SparkSession, path: str, header: bool = False, sep: str = ",") -> DataFrame:
        return read_csv_typed(spark, path, self.schema_for(path), header=header, sep=sep)


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every image file under ``folder`` as (origin, height, width, grey), with the columns of a partitioned folder.

    grey has 0.299 red + 0.587 green + 0.114 blue of each pixel, rounded, row
    by row from the top left.  Files that are no readable image have a row with
    a null height, width and grey, so no file goes unnamed.
    """
    raw = spark.read.format("image").option("dropInvalid", "false").load(folder)
    good = F.col("image.height") > 0

    @F.arrow_udf("array<int>")
    def grey(images: pa.Array) -> pa.Array:
        out = []
        for image in images.to_pylist():
            if image is None:
                out.append(None)
                continue
            pixels = np.frombuffer(image["data"], np.uint8).reshape(-1, image["nChannels"]).astype(np.int64)
            # Channels are blue, green, red and perhaps opacity; weights in thousandths keep halves exact.
            out.append((pixels[:, :3] @ [114, 587, 299] + 500) // 1000 if image["nChannels"] >= 3 else pixels[:, 0])
        return pa.array(out, pa.list_(pa.int32()))

    return raw.select("image.origin", F.when(good, F.col("image.height")).alias("height"), F.when(good, F.col("image.width")).alias("width"),
                      grey(F.when(good, F.struct("image.nChannels", "image.data"))).alias("grey"), *[c for c in raw.columns if c != "image"])
