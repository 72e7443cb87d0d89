"""Mix sources to target weights by drawing blocks of words without replacement.

The words of each source, in a seeded order of its documents, are cut into
equal blocks.  A source gives whole blocks and the first words of one more, so
it meets its target to the word, however small it is.  A
splitting tree deals them out: at each node the blocks that go to the left half
of the shards are one multivariate hypergeometric draw.  Shards then take
disjoint runs of each source's permuted blocks and shuffle them locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.ranking import total_before, uniform
from cauce.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    weight: float


def targets(sources: list[Source], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most`` times its size, and what is cut off is shared anew."""
    given = [0.0] * len(sources)
    open_, left = list(range(len(sources))), float(total)
    while open_ and left > 0:
        weight = sum(sources[i].weight for i in open_)
        full = [i for i in open_ if left * sources[i].weight / weight >= most * sources[i].size]
        if not full:
            for i in open_:
                given[i] = left * sources[i].weight / weight
            break
        for i in full:
            given[i] = most * sources[i].size
        left -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return given


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks by shard and source: rows sum to nearly equal totals, columns exactly to the quotas."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


def block_plan(sources: list[Source], wanted: list[float], block: int, shards: int, seed: int) -> list[tuple]:
    """(source number, block number, words, shard) for every block taken, once for each time it is taken.

    ``words`` counts from the start of the block; only one block of a source gives less than all it has.
    """
    random = np.random.default_rng(seed)
    taken = []
    for source, target in zip(sources, wanted):
        n = math.ceil(source.size / block)
        passes, rest = divmod(round(target), source.size) if source.size else (0, 0)
        order = [random.permutation(n) for _ in range(passes + 1)]
        sizes = np.full(n, block)
        if n:
            sizes[-1] = source.size - block * (n - 1)
        reached = np.cumsum(sizes[order[-1]])
        order[-1] = order[-1][: int(np.searchsorted(reached, rest)) + 1 if rest else 0]
        blocks = np.concatenate(order)
        words = sizes[blocks]
        if rest:
            words[-1] -= reached[len(order[-1]) - 1] - rest
        # Turned by chance, or the partly taken blocks of all sources would meet in the last shards.
        turn = int(random.integers(len(blocks))) if len(blocks) else 0
        taken.append((np.roll(blocks, turn), np.roll(words, turn)))
    by_shard = split_quotas(np.array([len(blocks) for blocks, _ in taken], dtype=np.int64), shards, random)
    ends = by_shard.cumsum(axis=0)
    return [(i, int(b), int(w), int(s)) for i, (blocks, words) in enumerate(taken)
            for b, w, s in zip(blocks, words, np.searchsorted(ends[:, i], np.arange(len(blocks)), side="right"))]


def mix(rows: DataFrame, key: str, source: str, size: str, weights: list[float], most: float = 3.0,
        shards: int = 40, blocks: int = 20_000, seed: int = 29, place: str | None = None) -> DataFrame:
    """How many words the mix takes from each row, and in which shards they land.

    A hash of ``place``, or else of ``key``, orders the rows of a source.
    Sources are ordered by code point, null last, and take ``weights`` in turn.
    The mix has as many words as the input, and each source gives its target,
    rounded to whole words.  Returns key, size, source_size,
    target (the source's), taken (words, repeats counted: at most ``most``
    times the size when that is whole) and shards (sorted, distinct).  A null
    size counts as 0, and rows of size 0 give nothing.  Repeated rows are
    separate rows.  An empty table gives an empty table.  The plan on the
    driver holds one line for each source and each block taken, about
    ``blocks`` plus the number of sources, whatever the size of the corpus.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))
    base = stored(rows.select(F.col(key).alias("_key"), name.alias("_source"),
                              F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
                              uniform(F.col(place or key), seed=seed).alias("_draw")), "mix-rows")
    found = sorted(((r[0], r[1]) for r in base.groupBy("_source").agg(F.sum("_size")).toLocalIterator()),
                   key=lambda x: (x[0] == "null", x[0].encode()))
    sources = [Source(n, s, weights[i % len(weights)]) for i, (n, s) in enumerate(found)]
    total = sum(s.size for s in sources)
    wanted = targets(sources, total, most)
    block = max(1, total // blocks)
    spark = rows.sparkSession
    plan = spark.createDataFrame([(sources[i].name, b, w, s) for i, b, w, s in
                                  block_plan(sources, wanted, block, shards, seed)],
                                 "_source string, _block long, _given long, _shard int")
    drawn = plan.groupBy("_source", "_block", "_given").agg(F.count("*").alias("_times"), F.collect_set("_shard").alias("_in"))
    known = spark.createDataFrame([(s.name, s.size, t) for s, t in zip(sources, wanted)],
                                  "_source string, source_size long, target double")
    placed = stored(total_before(base, ["_source"], "_draw", ["_key", "_size"], "_size", "_from").withColumn(
        "_row", F.struct("_source", "_key", "_from", "_size")), "mix-order")
    pieces = (placed.where("_size > 0")
              .select("_row", "_source", "_from", "_size",
                      F.explode(F.expr(f"sequence(_from div {block}, (_from + _size - 1) div {block})")).alias("_block"))
              .join(drawn, ["_source", "_block"])
              .select("_row", "_in", (F.col("_times") * (
                  F.least(F.col("_from") + F.col("_size"), F.col("_block") * block + F.col("_given"))
                  - F.greatest(F.col("_from"), F.col("_block") * block))).alias("_words"))
              .where("_words > 0")
              .groupBy("_row").agg(F.sum("_words").alias("_taken"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("_in")))).alias("_shards")))
    return (placed.join(pieces, "_row", "left").join(known, "_source")
            .select(F.col("_key").alias(key), F.col("_size").alias("size"), "source_size", "target",
                    F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("_shards", F.array().cast("array<int>")).alias("shards")))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed at source weights 5, 2, 1, repeating, counted in words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORDS)).alias("words"))
    return mix(sized, "doc_id", "source", "words", [5.0, 2.0, 1.0])
