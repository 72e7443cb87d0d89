"""Cut a corpus into shards that all have the mixture of the whole.

Each source is shuffled by a seeded hash and its rows are given fractional
ranks, evenly spaced over [0, 1).  Sorting all rows by fractional rank
interleaves the sources in proportion, so any contiguous cut has the mixture
of the whole corpus, to within one row for each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.ranking import total_before, uniform
from cauce.llm.storage import stored


def assign_shards(rows: DataFrame, key: str, stratum: str, shards: int, seed: int = 17) -> DataFrame:
    """Every column of ``rows`` plus ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  A null stratum is a stratum of its
    own.  Repeated rows are kept and placed one by one.  An empty table gives
    an empty table.  ``rows`` should be narrow: it is stored and sorted; join
    texts back by key.  Columns named like the two results are replaced.
    """
    rows = rows.drop("shard", "slot")
    source = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("null"))
    base = stored(rows.select(F.struct("*").alias("_row"), source.alias("_source"), F.col(key).alias("_key"),
                              uniform(F.col(key), seed=seed).alias("_draw"), F.lit(1).alias("_one")), "shard-rows")
    total = base.count()
    sizes = base.groupBy("_source").agg(F.count("*").alias("_size"))
    ranked = total_before(base, ["_source"], "_draw", ["_key"], "_one", "_rank")
    # Sources start at different phases; otherwise all single-row sources would meet at one rank.
    placed = stored(ranked.join(sizes, "_source").withColumn(
        "_fraction", (F.col("_rank") + uniform(F.col("_source"), seed=seed + 1)) / F.col("_size"))
        .select("_row", "_key", "_source", "_fraction", "_one"), "shard-ranks")
    ordered = total_before(placed, [], "_fraction", ["_source", "_key"], "_one", "_place")
    shard = F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col("_place") - first)
            .select("_row.*", "shard", "slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards with equal row counts and the corpus's mix of sources.

    ``size`` is the text's UTF-8 length plus 16 bytes for the record; a null text has none.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    narrow = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "source")
    return assign_shards(narrow, "doc_id", "source", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
