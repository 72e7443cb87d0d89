"""Joins, filters, recoding, counting and ordering operators."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators.cleaning import lowercase_strings, require_columns


def join_dimension(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on differently named keys, keeping both key columns."""
    require_columns(facts, [fact_key], "left input")
    require_columns(dim, [dim_key], "right input")
    return facts.join(dim, facts[fact_key] == dim[dim_key], how)


def join_text_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join on text keys after lower-casing every string column of both
    sides; repeated keys multiply, as in any equi-join (AQE splits skewed
    keys)."""
    a, b = lowercase_strings(left), lowercase_strings(right)
    return a.join(b, a[left_key] == b[right_key])


def attach_predictions(rows: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Left join predictions on a row key (never on feature values, which
    would multiply rows with equal features)."""
    return rows.join(predictions, key, "left")


def align_columns(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Place two tables' columns side by side by a shared row key."""
    return a.join(b, key, "full")


def filter_by_other(df: DataFrame, other: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Keep rows whose key passes ``predicate`` in another table (semi join)."""
    return df.join(other.where(predicate).select(key), key, "left_semi")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == value)


def filter_compare(df: DataFrame, predicate: Column, exclude_nan: Sequence[str] = ()) -> DataFrame:
    """Filter by a comparison; NaN (which Spark orders above every number) is
    excluded for the named columns."""
    out = df.where(predicate)
    for c in exclude_nan:
        out = out.where(~F.isnan(F.col(c)))
    return out


def trim_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Keep rows with lo ≤ value ≤ hi."""
    return df.where(F.col(column).between(lo, hi))


def flag_rows(df: DataFrame, name: str, predicate: Column, columns: Sequence[str] = (), yes: str = "Yes",
              no: str = "No") -> DataFrame:
    """A Yes/No column; a null predicate, or a null or NaN in any of
    ``columns``, gives No (Spark orders NaN above every number)."""
    ok = F.coalesce(predicate, F.lit(False))
    for c in columns:
        ok = ok & ~F.isnan(F.col(c)) if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else ok
        ok = ok & F.col(c).isNotNull()
    return df.withColumn(name, F.when(ok, yes).otherwise(no))


def recode_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Replace listed values; other values stay as they are."""
    expr = None
    for src, dst in mapping.items():
        expr = F.when(F.col(column) == src, F.lit(dst)) if expr is None else expr.when(F.col(column) == src, F.lit(dst))
    return df.withColumn(column, expr.otherwise(F.col(column)) if expr is not None else F.col(column))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast named columns; text that does not convert becomes null."""
    return df.withColumns({c: F.expr(f"try_cast(`{c}` as {t})") for c, t in types.items()})


def value_counts(df: DataFrame, column: str, dropna: bool = False) -> DataFrame:
    """Rows per value (a null group unless ``dropna``)."""
    data = df.where(F.col(column).isNotNull()) if dropna else df
    return data.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def counts_by_class(df: DataFrame, column: str, klass: str) -> DataFrame:
    return df.groupBy(column, klass).agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, distinct) exact counts of non-null values, one aggregate."""
    wide = df.agg(*[F.count_distinct(c).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column, distinct)")


def code_dictionary(df: DataFrame, category: str, code: str) -> DataFrame:
    """First (smallest) code seen for each category value."""
    return df.groupBy(category).agg(F.min(code).alias(code))


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    return df.orderBy(*order)


def first_rows(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows by an explicit order (a top-n report)."""
    return df.orderBy(*order).limit(n)
