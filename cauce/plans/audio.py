"""Audio clips: silence the loud part of each clip at its own minimum-error
threshold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cauce.operators import thresholding as th
from cauce.sources.tables import read_table

BINS = 300


@pandas_udf(T.ArrayType(T.DoubleType()))
def rescaled(samples: pd.Series) -> pd.Series:
    """v = (x − min) / (max − min) · 255 per sample, 0 for a constant clip.

    Computed in Arrow batches: as a column expression the clip's min and max
    would be re-evaluated for every sample once Spark inlines them into the
    per-element function."""
    out = []
    for x in samples:
        if x is None:
            out.append(None)
            continue
        a = np.asarray(x, dtype=np.float64)
        lo, hi = (a.min(), a.max()) if a.size else (0.0, 0.0)
        out.append((a - lo) / (hi - lo) * 255.0 if hi > lo else np.zeros_like(a))
    return pd.Series(out)


def audio_clip_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold each clip's rescaled samples over 300 unit bins and zero the
    samples above it; samples below or equal keep their original value."""
    clips = read_table(spark, base_dir, "audio_clips").select("clip_id", "samples").withColumn(
        "__v", rescaled(F.col("samples")))
    best = clips.withColumn("threshold", th.threshold_udf(BINS)("__v")["threshold"])
    masked = F.zip_with("samples", "__v", lambda x, v: F.when(v > F.col("threshold"), F.lit(0.0).cast("float"))
                        .otherwise(x))
    return best.select("clip_id", "threshold", masked.alias("samples"))
