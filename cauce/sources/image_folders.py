"""Folders of labelled image files: one sub-folder ``label=<n>`` for each class, files named by image id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.session import cut_lineage, publish, workspace
from cauce.sources.files import read_images


def load_labelled_images(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """(image_id, label, pixels) of every readable image; pixels as grey levels, row by row.

    Damaged files are listed by name and label in the table at ``quarantine``
    and don't stop the job.  Images without a class are in ``label=`` with the
    name that Spark gives to null.
    """
    files = cut_lineage(read_images(spark, folder).withColumn("file_name", F.regexp_extract("origin", r"([^/]+)$", 1)))
    damaged = files.where("grey is null").select("file_name", F.col("label").cast("int").alias("label"), "origin")
    publish(damaged, "damaged", quarantine or f"{workspace(spark, 'damaged-images')}/files")
    number = F.regexp_extract("file_name", r"^(-?[0-9]+)\.", 1)
    return files.where("grey is not null").select(number.cast("long").alias("image_id"), F.col("label").cast("int").alias("label"),
                                                  F.col("grey").alias("pixels"))
