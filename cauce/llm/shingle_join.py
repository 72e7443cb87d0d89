"""Link documents whose sets of word shingles are nearly equal.

Adaptive multi-match prefixes.  The shingles of a document are put in one
global order, rare ones first.  Two documents that reach the similarity share a
shingle within short prefixes of that order; if the prefixes are one shingle
longer, they share two, and so on.  Documents with common shingles would meet
many strangers, so each document takes the prefix length with the least
estimated cost and asks for as many shared shingles as that length allows.
Candidates are verified on whole sets.

Copies are settled first: equal sets are one class, and each class is linked to
the most central member of its prefix buckets.  The pairwise search then only
has to bring out links between groups that are still apart, so a group of many
near copies costs a few links for each copy, not one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.components import components
from cauce.llm.storage import small_side, stored
from cauce.llm.text_arrays import flat_bytes, pieces, shingle_hashes, word_hashes

#: Words below this share of all words count as equally rare, so at most 1 / RARE words have a known frequency.
RARE = 2e-5
#: Bits of the sketches that travel with postings, and of those that are compared before whole sets are.
_SKETCH, _WIDE = 1024, 8192
_LONGS = _SKETCH // 64
_MOST_MATCHES = 4


def frequent_words(documents: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and shares of the words that make up at least ``RARE`` of the text.

    Each task reports the words that are frequent in what it read; a word that
    is frequent overall is so in at least one task.  All texts are counted, and
    at most 1 / RARE words reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, int] = {}
        total = 0
        for batch in pieces(batches, "text"):
            words, _ = word_hashes(*flat_bytes(batch.column("text")))
            total += len(words)
            found, counts = np.unique(words, return_counts=True)
            often = counts >= max(2, RARE * len(words))
            for w, c in zip(found[often].view(np.int64).tolist(), counts[often].tolist()):
                held[w] = held.get(w, 0) + c
        often = {w: c for w, c in held.items() if c >= RARE * total}
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(often), pa.int64()), "n": pa.array(list(often.values()), pa.int64()),
                                          "total": pa.array([0] * len(often), pa.int64())})
        yield pa.RecordBatch.from_pydict({"word": pa.array([0], pa.int64()), "n": pa.array([0], pa.int64()), "total": pa.array([total], pa.int64())})

    counted = stored(documents.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long, total long")
                     .groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "word-counts")
    total = counted.agg(F.sum("total")).first()[0] or 1
    rows = counted.where(F.col("n") >= RARE * total).select("word", "n").toPandas()
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], rows["n"].to_numpy(np.float64)[order] / total


class Tokens:
    """Shingles as 64-bit numbers whose order is the global one: estimated frequency first, then a hash."""

    def __init__(self, width: int, frequent: tuple[np.ndarray, np.ndarray]):
        self.width, self.words = width, frequent[0]
        self.logs = np.log(frequent[1])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts, sorted within each and distinct, and where each text's begin."""
        words, owner = word_hashes(*flat_bytes(texts))
        hashes, text, at = shingle_hashes(words, owner, self.width)
        known = np.full(len(words), math.log(RARE))
        if len(self.words) and len(words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = np.where(self.words[place] == words, self.logs[place], known)
        running = np.concatenate([[0.0], np.cumsum(known)])
        last = np.minimum(at + self.width, np.searchsorted(owner, text, side="right"))
        # Half steps of the natural logarithm: 0 for the rarest.
        level = np.clip((running[last] - running[at] - self.width * math.log(RARE)) * 2, 0, 126).astype(np.uint64)
        tokens = (level << np.uint64(56)) | (hashes >> np.uint64(8))
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for i in range(len(texts)):
            tokens[bounds[i]:bounds[i + 1]].sort()
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
        tokens, text = tokens[new], text[new]
        return tokens, np.searchsorted(text, np.arange(len(texts) + 1))

    def share(self, tokens: np.ndarray) -> np.ndarray:
        """The estimated share of all shingles that each token makes up."""
        return np.exp((tokens >> np.uint64(56)).astype(np.float64) / 2 + self.width * math.log(RARE))


def _prefix(tokens: Tokens, mine: np.ndarray, least: float, documents: int) -> tuple[int, int]:
    """Prefix length and matches to ask for, by estimated cost: postings read plus strangers met."""
    n = len(mine)
    needed = math.ceil(least * n - 1e-9)
    most = min(_MOST_MATCHES, needed)
    share = np.cumsum(tokens.share(mine[:n - needed + most])) * n
    best = (math.inf, 0, 1)
    for matches in range(1, most + 1):
        length = n - needed + matches
        expected = min(share[length - 1], 50.0)
        # Chance that a stranger shares so many tokens of the prefix: the tail of a Poisson distribution.
        tail = 1 - math.exp(-expected) * sum(expected**k / math.factorial(k) for k in range(matches))
        cost = length + documents * expected * 0.1 + documents * max(tail, 0.0) * n * 0.1
        best = min(best, (cost, length, matches))
    return best[1], best[2]


def signatures(documents: DataFrame, key: str, text: str, tokens: Tokens, least: float, count: int) -> DataFrame:
    """For each row: size and fingerprint of its set, a parity sketch, and its prefix with the matches it asks for."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            all_tokens, starts = tokens.of(batch.column("text"))
            rows = []
            for i in range(batch.num_rows):
                mine = all_tokens[starts[i]:starts[i + 1]]
                if not len(mine):
                    rows.append((0, 0, 0, [0] * _LONGS, [], 0))
                    continue
                length, matches = _prefix(tokens, mine, least, count)
                odd = np.bincount((mine & np.uint64(_SKETCH - 1)).astype(np.int64), minlength=_SKETCH) & 1
                spread = mine * np.uint64(0x9E3779B97F4A7C15)
                rows.append((len(mine), int(mine.sum(dtype=np.uint64).view(np.int64)),
                             int(np.bitwise_xor.reduce(spread ^ (spread >> np.uint64(29))).view(np.int64)),
                             np.packbits(odd.astype(np.uint8)).view(np.int64).tolist(),
                             mine[:length].view(np.int64), matches))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                ["id", "n", "f1", "f2", "sketch", "prefix", "matches"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
    return documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        sign, "id long, n long, f1 long, f2 long, sketch array<long>, prefix array<long>, matches long")


def _near(least: float) -> Column:
    """Whether sketches allow the similarity: each differing shingle turns one bit at most."""
    differing = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(_LONGS)), F.lit(0))
    return ((differing <= (1 - least) / (1 + least) * (F.col("a.n") + F.col("b.n")) + 1e-9)
            & (F.least("a.n", "b.n") >= least * F.greatest("a.n", "b.n") - 1e-9))


def _verified(pairs: DataFrame, documents: DataFrame, key: str, text: str, tokens: Tokens, least: float) -> DataFrame:
    """Those of the pairs (x, y) that reach the similarity on whole sets.

    A wide parity sketch, a kilobyte for each document, rules out strangers
    with long texts before whole sets are sent around.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, starts = tokens.of(batch.column("text"))
            wide = np.zeros((batch.num_rows, _WIDE // 64), np.int64)
            for i in range(batch.num_rows):
                mine = (found[starts[i]:starts[i + 1]] & np.uint64(_WIDE - 1)).astype(np.int64)
                wide[i] = np.packbits((np.bincount(mine, minlength=_WIDE) & 1).astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.view(np.int64))),
                 pa.array(list(wide), pa.list_(pa.int64()))], ["id", "tokens", "wide"])

    wanted = stored(pairs.select(F.col("x").alias("id")).union(pairs.select("y")).distinct(), "candidates")
    held = stored(documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(small_side(wanted), "id", "left_semi")
                  .mapInArrow(sets, "id long, tokens array<long>, wide array<long>"), "candidate-sets")
    sketched = held.select("id", F.size("tokens").alias("n"), "wide")
    turned = F.aggregate(F.zip_with("a.wide", "b.wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda s, x: s + x)
    pairs = stored(pairs.join(sketched.alias("a"), F.col("x") == F.col("a.id")).join(sketched.alias("b"), F.col("y") == F.col("b.id"))
                   .where(turned <= (1 - least) / (1 + least) * (F.col("a.n") + F.col("b.n")) + 1e-9)
                   .select("x", "y").distinct(), "likely-pairs")
    joined = (pairs.join(held.select(F.col("id").alias("x"), F.col("tokens").alias("tx")), "x")
              .join(held.select(F.col("id").alias("y"), F.col("tokens").alias("ty")), "y"))
    both = joined.select("x", "y", (F.size("tx") + F.size("ty")).alias("all"), F.size(F.array_intersect("tx", "ty")).alias("both"))
    return both.where(F.col("both") >= least * (F.col("all") - F.col("both")) - 1e-9).select("x", "y").distinct()


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                   least: float = 0.8) -> DataFrame:
    """One row for each document: key, n_shingles and component_id.

    Documents are linked if the Jaccard similarity of their sets of ``width``
    word shingles is ``least`` or more; component_id is the smallest key that
    links reach.  Texts with fewer words have one shingle, all their words.
    Null and wordless texts have none and are components of their own.  Keys
    are whole numbers.  Repeated rows give a row each; rows without a key are
    left out.  An empty table gives an empty table.
    """
    documents = documents.select(key, text).where(F.col(key).isNotNull())
    tokens = Tokens(width, frequent_words(documents, text))
    signed = stored(signatures(documents, key, text, tokens, least, documents.count()), "signatures")
    classes = stored(signed.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("first"), F.count("*").alias("copies")),
                     "equal-sets")
    firsts = stored(signed.join(classes, (F.col("id") == F.col("first")) & (signed.n == classes.n) & (signed.f1 == classes.f1)
                                & (signed.f2 == classes.f2)).select("id", signed.n, signed.f1, signed.f2, "copies", "sketch", "prefix", "matches")
                    .dropDuplicates(["id", "n", "f1", "f2"]), "classes")
    postings = firsts.select("id", F.explode("prefix").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("df")).where("df > 1").select("token")
    live = stored(postings.join(shared, "token"), "postings")
    about = firsts.select("id", "n", "matches", "copies", F.size("prefix").alias("length"),
                          *[F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(_LONGS)])

    # Each class meets the most central member of its buckets: the one whose prefix is shared most widely.
    central = (live.groupBy("id").agg(F.count("*").alias("met")).join(about, "id")
               .select("id", F.struct((F.col("met") / F.col("length")).alias("part"), "copies", (-F.col("id")).alias("id")).alias("rank")))
    leaders = live.join(central, "id").groupBy("token").agg((-F.max("rank")["id"]).alias("leader"))
    stars = (live.join(leaders, "token").where("id <> leader").groupBy("id", "leader").count()
             .groupBy("id").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")))
    a, b = about.alias("a"), about.alias("b")
    to_centre = stored(stars.alias("s").join(a, F.col("a.id") == F.col("s.id")).join(b, F.col("b.id") == F.col("s.leader"))
                       .where(_near(least)).select(F.col("a.id").alias("x"), F.col("b.id").alias("y")), "star-pairs")
    first_links = stored(_verified(to_centre, documents, key, text, tokens, least), "star-links")

    # What is still apart meets in the buckets that hold more than one group.
    grouped = live.join(components(first_links, "x", "y").withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed_buckets = grouped.groupBy("token").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p < q")
    open_ = stored(grouped.join(mixed_buckets.select("token"), "token").join(about.drop("copies", "length"), "id"), "open-postings")
    a, b = open_.alias("a"), open_.alias("b")
    across = stored(a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.id") < F.col("b.id"))
                           & (F.col("a.component") != F.col("b.component")) & _near(least))
                    .groupBy(F.col("a.id").alias("x"), F.col("b.id").alias("y"))
                    .agg(F.count("*").alias("met"), F.min(F.least("a.matches", "b.matches")).alias("asked"))
                    .where("met >= asked").select("x", "y"), "pairs")
    links = first_links.union(_verified(across, documents, key, text, tokens, least))

    # Every row belongs to the group of its set.
    members = signed.where("n > 0").join(classes.select("n", "f1", "f2", "first"), ["n", "f1", "f2"]).select("id", "n", "first")
    groups = components(links, "x", "y").withColumnRenamed("node", "first")
    placed = members.join(groups, "first", "left").select("id", "n", F.coalesce("component", "first").alias("component"))
    return placed.union(signed.where("n = 0").select("id", "n", F.col("id").alias("component"))).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more over three-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, least=0.9)
