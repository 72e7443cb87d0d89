"""Exports that belong together line by line, without a shared key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators.ordering import gapless_numbers
from cauce.session import publish
from cauce.sources.activity_exports import CSV


def read_lines(spark: SparkSession, path: str, columns: dict[str, str], name: str, folder: str) -> DataFrame:
    """The records of a CSV export with ``line_no``, counted from 1 over all its files in the order of their names.

    Files have no header, and line feeds end their lines.  Null, NaN and empty text load as null; all other
    text stays as it is.  Lines are numbered where they are read: only the
    number of lines in each file is gathered.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.schema(text).options(**CSV, lineSep="\n").csv(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_split"))
    values = [F.when(~F.col(c).isin("", "NaN"), F.col(c)).cast(kind).alias(c) if kind != "string"
              else F.when(F.col(c) != "", F.col(c)).alias(c) for c, kind in columns.items()]
    read = publish(rows.select("_file", "_split", F.monotonically_increasing_id().alias("_at"), *values), name, f"{folder}/{name}")
    return gapless_numbers(read, ["_file", "_split"], "_at", "_line").select((F.col("_line") + 1).alias("line_no"), *columns)


def join_by_line(left: DataFrame, right: DataFrame, folder: str) -> DataFrame:
    """Line n of one export beside line n of the other; past the end of the shorter one its columns are null.

    ``folder``/unmatched receives how many lines of each export have no partner.
    """
    joined = publish(left.withColumn("_l", F.lit(True)).join(right.withColumn("_r", F.lit(True)), "line_no", "full"), "joined", f"{folder}/joined")
    publish(joined.agg(F.count_if(F.col("_r").isNull()).alias("left_lines"), F.count_if(F.col("_l").isNull()).alias("right_lines")),
            "unmatched", f"{folder}/unmatched")
    return joined.drop("_l", "_r")
