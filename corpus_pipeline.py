"""From raw documents to training shards: language, near copies, benchmark leaks, mixture, sharding.

Each stage takes (spark, docs, sf_dir) and returns the rows it keeps, with the
columns of ``documents``; the last one returns the shard and place of each row.
Run it as a whole with ``run``, or stage by stage with the output of one as the
input of the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.llm import benchmark_leaks, language_id, shingle_join, source_mix, stratified_shards
from cauce.llm.storage import passing_tables, small_side, stored


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null or letterless texts, and undecided ones."""
    known = language_id.dictionaries(docs, "doc_id", "text", "lang")
    judged = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), known).alias("language"))
    return judged.where("language.accepted").select("doc.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, with a key of its own, ``row``: the number of its file and its place in it.

    Texts aren't copied for that.  Rows that don't come straight from files are written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.select(place["file_path"].alias("file"), place["row_index"].alias("place"), F.struct("*").alias("doc"))
    except AnalysisException:
        return numbered(stored(docs, "documents"))
    # One line for each file.
    files = placed.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long"))
    return placed.join(small_side(stored(files, "files")), "file").select(
        (F.shiftleft("number", 40) + F.col("place")).alias("row"), "doc")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that near-copy links connect, keep the one with the smallest doc_id.

    Only texts count: different documents under one doc_id, or without one, all stay.
    """
    rows = numbered(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    with passing_tables(spark):
        groups = shingle_join.similar_groups(rows.select("row", "doc.text"), "row").join(rows.select("row", "doc.doc_id"), "row")
        kept = stored(groups.groupBy("component_id").agg(first.alias("first")).select("first.row"), "kept", last=True)
    return rows.join(small_side(kept), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = numbered(docs)
    found = benchmark_leaks.leaks(rows.select("row", "doc.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row")
    leaking = stored(found.select("row").distinct(), "leaking")
    return rows.join(small_side(leaking), "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their weights.

    Each document's share of the mix is rounded up or down at random, seeded
    by its id and text, so sources come out near their targets.
    """
    rows = numbered(docs)
    sized = rows.select("row", F.xxhash64("doc.doc_id", "doc.text").alias("seed"), "doc.source",
                        F.regexp_count("doc.text", F.lit(source_mix.WORDS)).alias("words"))
    mixed = source_mix.mix(sized, "row", "source", "words", [5.0, 2.0, 1.0], place="seed")
    shares = stored(mixed.where("taken > 0").select("row", (F.col("taken") / F.col("size")).alias("share")), "shares")
    seed = F.xxhash64("doc.doc_id", "doc.text")
    copies = F.floor(F.col("share") + source_mix.uniform(seed, seed=31)).cast("int")
    return (rows.join(small_side(shares), "row").withColumn("copies", copies).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and place of every row; repeated documents have a row for each copy."""
    return stratified_shards.assign_shards(docs.select("doc_id", "source"), "doc_id", "source", 40)


STAGES = [
    ("language", keep_known_language),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each stage's rows are written before the next one reads them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
