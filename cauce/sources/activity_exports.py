"""CSV exports of the roster and the activity logs, typed by file name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.sources.files import SchemaRegistry
from cauce.sources.tables import SCHEMAS

#: Export names with the table that each one carries.
EXPORTS = {"atletas": "athletes", "correr": "run_log", "nadar": "swim_log"}
#: Quotes are doubled inside quoted text; blanks, backslashes and line breaks are kept.
CSV = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
COLUMNS = {"email": "string", "full_name": "string", "country": "string", "heart_rate": "int", "distance_m": "int",
           "climb_m": "int", "strokes": "int", "active_minutes": "int", "session_date": "string"}


def export_columns(table: str) -> list[str]:
    """An export has the columns of its table but for the time of the sync."""
    return [c for c in SCHEMAS[table].names if c != "synced_at"]


def load_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every record of the exports at ``paths``: source (the export's name) and all columns.

    Files have no header; names and types follow from the file's own name, and
    a name without declared columns fails.  Columns that a file lacks are null,
    and empty text loads as null."""
    known = SchemaRegistry([(name, SCHEMAS[table][:len(export_columns(table))]) for name, table in EXPORTS.items()])
    loaded = []
    for path in paths:
        file = path.rstrip("/").rsplit("/", 1)[-1]
        rows = spark.read.schema(known.schema_for(file)).options(**CSV, mode="FAILFAST").csv(path)
        source = next(name for name in EXPORTS if name in file)
        values = [F.when(F.col(c).cast("string") != "", F.col(c)) if c in rows.columns else F.lit(None).cast(kind)
                  for c, kind in COLUMNS.items()]
        loaded.append(rows.select(F.lit(source).alias("source"), *[v.alias(c) for v, c in zip(values, COLUMNS)]))
    return reduce(lambda a, b: a.unionByName(b), loaded)
