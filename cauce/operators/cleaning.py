"""Column checks, projections, null handling and unions."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


class MissingColumnsError(ValueError):
    """Raised when an operator's input lacks columns it needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, naming every missing column (names are case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def select_rename(df: DataFrame, mapping: dict[str, str] | Iterable[str]) -> DataFrame:
    """Keep, order and rename columns: ``{source: target}`` or a list of names."""
    if isinstance(mapping, dict):
        require_columns(df, mapping.keys())
        return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])
    names = list(mapping)
    require_columns(df, names)
    return df.select(*names)


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of ``subset`` (default all)."""
    cols = list(subset) if subset is not None else df.columns
    require_columns(df, cols)
    if not cols:
        return df
    return df.where(~reduce(lambda a, b: a | b, [is_missing(df, c) for c in cols]))


def row_loss_report(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """One row: rows before, rows after dropping incomplete rows, percent lost
    (two decimals; null for empty input).  A single aggregate pass."""
    cols = list(subset) if subset is not None else df.columns
    incomplete = reduce(lambda a, b: a | b, [is_missing(df, c) for c in cols])
    return (df.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(~incomplete).alias("rows_after"))
            .withColumn("percent_lost",
                        F.round(F.try_divide((F.col("rows_before") - F.col("rows_after")) * 100.0,
                                             F.col("rows_before")), 2)))


def null_profile(df: DataFrame, columns: Iterable[str] | None = None, include_nan: bool = True) -> DataFrame:
    """One row per column with its count of missing values, in one pass."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(*[F.count_if(is_missing(df, c) if include_nan else F.col(c).isNull()).alias(c)
                      for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column, missing)")


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls (and NaN in floating columns) of the named columns."""
    require_columns(df, values.keys())
    out = []
    for name in df.columns:
        if name in values:
            out.append(F.when(is_missing(df, name), F.lit(values[name]).cast(df.schema[name].dataType))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(out)


def fill_mean(df: DataFrame, column: str) -> DataFrame:
    """Replace null or NaN values with the mean of the others, cast back to the
    column's type (integers truncate).  The mean is a one-row aggregate that
    Spark broadcasts, so the fill stays one distributed plan."""
    require_columns(df, [column])
    kind = df.schema[column].dataType
    if not isinstance(kind, NUMERIC_TYPES):
        raise TypeError(f"column {column} is {kind.simpleString()}, not numeric")
    missing = is_missing(df, column)
    mean = df.where(~missing).agg(F.avg(F.col(column).cast("double")).alias("__fill_mean"))
    return (df.crossJoin(F.broadcast(mean))
            .withColumn(column, F.when(missing, F.col("__fill_mean").cast(kind)).otherwise(F.col(column)))
            .drop("__fill_mean"))


def fill_median(df: DataFrame, column: str) -> DataFrame:
    """Replace null or NaN values with the exact median of the others, cast back
    to the column's type.  Each task counts distinct values, so the column
    should have a bounded number of them, as scores and ratings do."""
    require_columns(df, [column])
    missing = is_missing(df, column)
    middle = df.where(~missing).agg(F.median(F.col(column).cast("double")).alias("__fill_median"))
    return (df.crossJoin(F.broadcast(middle))
            .withColumn(column, F.when(missing, F.col("__fill_median").cast(df.schema[column].dataType)).otherwise(F.col(column)))
            .drop("__fill_median"))


def nan_to_zero(df: DataFrame, column: str) -> DataFrame:
    """NaN becomes 0; null stays null."""
    c = F.col(column)
    return df.withColumn(column, F.when(F.isnan(c), F.lit(0).cast(df.schema[column].dataType)).otherwise(c))


def lowercase_strings(df: DataFrame) -> DataFrame:
    """Lower-case every string column (no trimming); other columns untouched."""
    return df.select([F.lower(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                      else F.col(f.name) for f in df.schema.fields])


def union_strict(frames: Iterable[DataFrame]) -> DataFrame:
    """Union keeping duplicates; every input must have the same column names in
    the same order."""
    frames = list(frames)
    if not frames:
        raise ValueError("union of no inputs")
    first = frames[0].columns
    for other in frames[1:]:
        if other.columns != first:
            raise MissingColumnsError(f"union inputs differ: {first} vs {other.columns}")
    return reduce(lambda a, b: a.unionByName(b), frames)


def tag_source(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, row count and top-level column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), F.col("n_rows"), F.lit(len(df.columns)).alias("n_columns"))
