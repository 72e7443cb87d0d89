"""Find benchmark items inside documents of any length.

A short item hidden in a long document has a tiny Jaccard similarity to it, so
the search is for containment: the share of the item's word shingles that the
document has.  Items are partitioned by size, and each keeps the MinHash sketch
(its smallest shingle hashes) that its partition needs: one shingle more than a
matching document may lack.  Every match therefore shares a sketched shingle
with its item, and none is missed.  Candidates are verified on whole shingle sets.
An item shorter than a shingle is one run of all its words, and documents are
searched for runs of that length too.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.expressions import let


WIDTH = 5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, width: int = WIDTH, shorter: Sequence[int] = ()) -> Column:
    """Distinct hashes of ``width`` successive words, lower-cased, punctuation aside.

    Shorter texts give one shingle of all their words; null and wordless texts give none.
    Runs of each length in ``shorter`` are added, hashed as a text of that length is.
    """
    hashed = F.transform(_words(text), lambda w: F.xxhash64(w))

    def run(h: Column, i: Column, length: int) -> Column:
        return reduce(lambda a, k: F.xxhash64(a, F.get(h, i + k)), range(length), F.lit(0).cast("long"))

    def runs(h: Column, length: int) -> Column:
        return F.when(F.size(h) >= length, F.transform(F.sequence(F.lit(0), F.size(h) - length), lambda i: run(h, i, length))
                      ).otherwise(F.array().cast("array<bigint>"))

    def joined(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - width),
                              lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
        whole = F.array(F.aggregate(h, F.lit(0).cast("long"), lambda a, x: F.xxhash64(a, x)))
        found = (F.when(F.size(h) >= width, F.array_distinct(windows)).when(F.size(h) > 0, whole)
                 .otherwise(F.array().cast("array<bigint>")))
        return F.array_distinct(F.concat(found, *[runs(h, length) for length in shorter])) if shorter else found

    return F.coalesce(let(hashed, joined), F.array().cast("array<bigint>"))


def leaks(documents: DataFrame, items: DataFrame, doc_key: str = "doc_id", doc_text: str = "text",
          item_key: str = "item_id", item_text: str = "text", least: float = 0.8) -> DataFrame:
    """Pairs (doc_key, item_key, containment) where a document has ``least`` of an item's shingles or more.

    Null or wordless texts on either side match nothing.  Rows without a key are
    searched as well and give pairs without one.  Repeated rows give one pair.
    Either table may be empty.
    """
    sets = (items.select(F.col(item_key).alias("_item"), shingles(F.col(item_text)).alias("_set"))
            .where(F.size("_set") > 0).distinct())
    partition = F.floor(F.log2(F.size("_set").cast("double")))
    # The largest set of a partition may lack this many shingles and still match.
    slack = F.floor(F.pow(F.lit(2.0), partition + 1) * (1 - least) + 1e-9)
    sketches = sets.select("_item", F.explode(F.slice(F.array_sort("_set"), 1, (slack + 1).cast("int"))).alias("_hash"))
    length = F.size(_words(F.col(item_text)))
    shorter = sorted(r[0] for r in items.select(length.alias("n")).where(f"n > 0 and n < {WIDTH}").distinct().collect())
    texts = documents.select(F.xxhash64(doc_key, doc_text).alias("_row"), F.col(doc_key).alias("_doc"), F.col(doc_text).alias("_text"))
    candidates = (texts.select("_row", F.explode(shingles(F.col("_text"), shorter=shorter)).alias("_hash"))
                  .join(sketches, "_hash").groupBy("_row").agg(F.collect_set("_item").alias("_items")))
    checked = (texts.join(candidates, "_row").select("_doc", "_items", shingles(F.col("_text"), shorter=shorter).alias("_has"))
               .select("_doc", "_has", F.explode("_items").alias("_item")).join(sets, "_item")
               .select("_doc", "_item", (F.size(F.array_intersect("_has", "_set")) / F.size("_set")).alias("containment"))
               .where(F.col("containment") >= least - 1e-12))
    return (checked.groupBy("_doc", "_item").agg(F.max("containment").alias("containment"))
            .select(F.col("_doc").alias(doc_key), F.col("_item").alias(item_key), "containment"))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
