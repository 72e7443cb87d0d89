"""CSV files of unknown layout: find separator, header and column types, and list what doesn't fit.

Everything about the columns comes from one aggregate over the file: how many
fields are filled, how many are numbers, how many are whole.  Tasks count their
own lines and only the counts are merged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.session import publish

SEPARATORS = (",", ";", "\t", "|")
NUMBER = r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$"
READ = {"quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "maxCharsPerColumn": "-1"}
LAYOUT = "separator string, position int, column_name string, column_type string, filled long, numbers long, total double"


def separator_of(line: str) -> str:
    """The candidate that divides the line most often, quoted text aside; a comma if none does."""
    bare = re.sub(r'"(?:[^"]|"")*"?', "", line)
    return max(SEPARATORS, key=bare.count)


def _is_number(field: Column) -> Column:
    return F.coalesce(field.rlike(NUMBER), F.lit(False))


def column_facts(rows: DataFrame) -> list[dict]:
    """filled, numbers, whole and total for each column of a table of text, from one aggregate."""
    def facts(name: str) -> Column:
        field = F.col(name)
        number = _is_number(field)
        return F.struct(F.count_if(field != "").alias("filled"), F.count_if(number).alias("numbers"),
                        F.count_if(number & field.rlike("^-?[0-9]+$") & field.try_cast("bigint").isNotNull()).alias("whole"),
                        F.sum(F.when(number, field.try_cast("double"))).alias("total")).alias(name)

    return [value.asDict() for value in rows.agg(*[facts(c) for c in rows.columns]).first()]


def type_of(facts: dict) -> str:
    """The narrowest type that holds all filled fields of a column."""
    if not facts["filled"] or facts["numbers"] < facts["filled"]:
        return "string"
    return "bigint" if facts["whole"] == facts["filled"] else "double"


def load_unknown_csv(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The layout of the file or folder of files at ``path``: one row for each column.

    A first line without any number is a header; the files of a folder share
    one layout.  An empty file gives no rows.  ``folder``/table receives the
    loaded rows with the types found, and ``folder``/conflicts the values that
    aren't numbers in columns that also hold numbers, with how often they occur.
    Quoted line breaks are allowed, so each file is read by one task: export
    large tables in several files.
    """
    start = spark.read.text(path).where("value <> ''").first()
    if start is None:
        return spark.createDataFrame([], LAYOUT)
    separator = separator_of(start[0])
    first = list(spark.read.options(**READ, sep=separator).csv(path).first())
    header = not any(re.match(NUMBER, field or "") for field in first)
    names = [f"_{i}" for i in range(1, len(first) + 1)]
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = spark.read.schema(text).options(**READ, sep=separator, header=str(header).lower()).csv(path)
    found = column_facts(rows)

    taken: set[str] = set()
    typed = []
    for name, title, facts in zip(names, first, found):
        known = title if header and title and title.lower() not in taken else f"column{name}"
        taken.add(known.lower())
        field = F.when(F.col(name) != "", F.col(name))
        typed.append(field.cast(type_of(facts)).alias(known))
    publish(rows.select(*typed), "table", f"{folder}/table")
    mixed = [(i, n) for i, (n, f) in enumerate(zip(names, found), 1) if 0 < f["numbers"] < f["filled"]]
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.col(n).alias("value")) for i, n in mixed]).cast(
        "array<struct<position:int,value:string>>")
    conflicts = rows.select(F.inline(pairs)).where((F.col("value") != "") & ~_is_number(F.col("value"))).groupBy("position", "value").count()
    publish(conflicts, "conflicts", f"{folder}/conflicts")
    return spark.createDataFrame([(separator, i, (title or None) if header else None, type_of(f), f["filled"], f["numbers"], f["total"])
                                  for i, (title, f) in enumerate(zip(first, found), 1)], LAYOUT)
