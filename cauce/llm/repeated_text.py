"""Remove every passage of a corpus that also occurs elsewhere, to the byte.

A passage is a string of ``length`` bytes.  Suffix arrays find those that repeat:

1. Every passage belongs to an anchor: the string of 32 bytes in it with the
   least hash.  Equal passages have equal anchors, so only anchors that occur
   twice need a closer look, and all copies of a passage meet in one shard.
2. Each shard sorts the suffixes of its text by Larsson-Sadakane refinement:
   groups of suffixes that agree so far are split by the ranks of what follows,
   which doubles the sorted depth, until ``length`` bytes are sorted.  Suffixes
   still in one group then share a passage.
3. The text around a very frequent anchor is divided over several shards.  They
   are merged by binary search of their sorted passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.storage import stored
from cauce.llm.text_arrays import flat_bytes, mixed, pieces, sliding_min, span_hashes

_ANCHOR = 32
#: A shard's positions and ranks have 21 bits each, so that a rank, the next rank and a position fit one number.
_BITS = 21
#: Distinct chunks around one anchor that one shard takes, and the bytes of text a shard is filled up to.
_GROUP = 1000
_SHARD = 1_900_000
#: Bytes of text that are cut into chunks at once.
_PIECE = 1_000_000


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the 32 bytes from each position on, by doubling."""
    h = mixed(data.astype(np.uint64) + np.uint64(1))
    step = 1
    while step < _ANCHOR:
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
        step *= 2
    return mixed(h)


def chunks_of(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor: anchor hash, hash of all their text, text number, first and last start."""
    if len(data) < length:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    hashes = _anchor_hashes(data)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least = sliding_min((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - _ANCHOR + 1)
    inside = np.ones(len(least) + 1, dtype=bool)
    inside[-1] = False
    for end in starts[1:-1]:
        inside[max(0, end - length + 1):end] = False
    change = np.ones(len(least), dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | ~inside[:-2]
    first = np.flatnonzero(change & inside[:-1])
    stop = np.flatnonzero(inside[:-1] & np.concatenate([change[1:] | ~inside[1:-1], [True]]))
    text = np.searchsorted(starts, first, side="right") - 1
    return (hashes[(least[first] & low).astype(np.int64)], span_hashes(data, first, stop + length), text,
            first - starts[text], stop - starts[text])


def sorted_groups(data: np.ndarray, depth: int) -> np.ndarray:
    """For each position the number of its group: equal if the next ``depth`` bytes are equal, and in sorted order.

    Positions nearer to the end than ``depth`` have no meaningful group.
    """
    n = len(data)
    place = np.uint64(_BITS)
    mask = np.uint64((1 << _BITS) - 1)
    positions = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(depth + 5, np.uint8)]).astype(np.uint64)
    first = np.zeros(n, np.uint64)
    for i in range(5):
        first = (first << np.uint64(8)) | padded[i:i + n]
    keys = np.sort((first << place) | positions)
    slots, heads = np.arange(n), keys >> place
    rank = np.zeros(n + depth, np.uint64)
    done = 5
    while True:
        new = np.ones(len(keys), dtype=bool)
        new[1:] = heads[1:] != heads[:-1]
        found = (keys & mask).astype(np.int64)
        rank[found] = np.maximum.accumulate(np.where(new, slots, 0)).astype(np.uint64)
        alone = new & np.concatenate([new[1:], [True]])
        slots, found = slots[~alone], found[~alone]
        if done >= depth or not len(found):
            return rank[:n].astype(np.int64)
        step = min(done, depth - done)
        keys = np.sort((((rank[found] << place) | rank[found + step]) << place) | found.astype(np.uint64))
        heads = keys >> place
        done += step


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


FOUND = "anchor long, chunk long, first array<long>, last array<long>, part long, passages array<long>, chunks array<long>, at array<long>"


def _search_shards(length: int):
    """Repeated passages in each shard; for divided anchors also the shard's sorted passages, cut into ranges."""
    # No field of a whole number may be empty: pandas would turn the column, hashes included, into fractions.
    def shard(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        texts = rows["text"].tolist()
        sizes = np.array([len(t) for t in texts])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        group = sorted_groups(data, length)
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        mine = group[starts[owner] + offset]
        repeated = np.bincount(mine, rows["copies"].to_numpy()[owner], minlength=len(data))[mine] > 1
        edges = np.concatenate([[0], np.cumsum(counts)])
        out = []
        for i, (anchor, chunk) in enumerate(zip(rows["anchor"], rows["chunk"])):
            first, last = _runs(repeated[edges[i]:edges[i + 1]])
            if len(first):
                out.append((anchor, chunk, first, last, -1, None, None, None))
        for anchor, held in rows[rows["parts"] > 1].groupby("anchor"):
            parts = int(held["parts"].iloc[0])
            wanted = np.flatnonzero(np.isin(owner, held.index.to_numpy()))
            at = starts[owner[wanted]] + offset[wanted]
            passage = span_hashes(data, at, at + length)
            passage, one = np.unique(passage, return_index=True)
            wanted = wanted[one]
            cuts = np.searchsorted(passage, np.array([(2**64 * p) // parts for p in range(1, parts)], np.uint64))
            for p, some in enumerate(np.split(np.arange(len(passage)), cuts)):
                if len(some):
                    out.append((anchor, 0, None, None, p, passage[some].view(np.int64),
                                rows["chunk"].to_numpy()[owner[wanted[some]]], offset[wanted[some]]))
        yield pd.DataFrame(out, columns=["anchor", "chunk", "first", "last", "part", "passages", "chunks", "at"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # Rows of one anchor and salt stay together, so shards end between groups.
            size = rows["text"].str.len().to_numpy().cumsum()
            new = (rows["anchor"].to_numpy()[1:] != rows["anchor"].to_numpy()[:-1]) | (
                rows["salt"].to_numpy()[1:] != rows["salt"].to_numpy()[:-1])
            ends, at, gone = np.flatnonzero(new) + 1, 0, 0
            while size[-1] - gone > _SHARD:
                fits = ends[(ends > at) & (size[ends - 1] - gone <= _SHARD)]
                later = ends[ends > at]
                if not len(later):
                    break
                end = int(fits[-1]) if len(fits) else int(later[0])
                yield from shard(rows.iloc[at:end].reset_index(drop=True))
                at, gone = end, int(size[end - 1])
            rest = rows.iloc[at:]
        if rest is not None and len(rest):
            yield from shard(rest.reset_index(drop=True))

    return run


def _merge(runs: pd.DataFrame) -> pd.DataFrame:
    """Starts of passages that several shards of one anchor have, found by binary search in their merged order."""
    merged = np.sort(np.concatenate([np.asarray(p, np.int64) for p in runs["passages"]]))
    found = []
    for passages, chunks, at in zip(runs["passages"], runs["chunks"], runs["at"]):
        again = np.searchsorted(merged, passages, side="right") - np.searchsorted(merged, passages) > 1
        found.append(pd.DataFrame({"chunk": np.asarray(chunks)[again], "first": np.asarray(at)[again]}))
    starts = pd.concat(found, ignore_index=True)
    return starts.assign(anchor=runs["anchor"].iloc[0], last=starts["first"])[["anchor", "chunk", "first", "last"]]


def repeated_spans(documents: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """(id, first, last): runs of starts whose passages also start elsewhere in the corpus."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", _PIECE):
            data, starts = flat_bytes(batch.column("text"))
            # A text longer than a piece comes alone and is taken in parts, each with all passages that start in it.
            parts = range(0, len(data) - length + 1, _PIECE) if batch.num_rows == 1 else [0]
            for part in parts:
                some = data[part:part + _PIECE + length - 1] if batch.num_rows == 1 else data
                anchor, chunk, row, first, last = chunks_of(some, starts if batch.num_rows > 1 else np.array([0, len(some)]), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(chunk.view(np.int64)), batch.column("id").take(pa.array(row)),
                     pa.array(first + part), pa.array(last + part)], ["anchor", "chunk", "id", "first", "last"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1_000_000):
            rows = []
            for value, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                data = value.as_py().encode()
                rows += [(w["anchor"], w["salt"], w["parts"], w["chunk"], w["copies"],
                          data[w["first"]:w["last"] + length]) for w in wanted]
            names = ["anchor", "salt", "parts", "chunk", "copies", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "text" else pa.int64())
                                              for n, c in zip(names, zip(*rows))], names)

    texts = _texts(documents, key, text)
    chunks = stored(texts.mapInArrow(cut, "anchor long, chunk long, id long, first long, last long"), "chunks")
    distinct = chunks.groupBy("anchor", "chunk").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first", "last")).alias("one"))
    again = (distinct.groupBy("anchor").agg(F.sum("copies").alias("all"), F.ceil(F.count("*") / _GROUP).alias("parts"))
             .where(F.col("all") > 1).select("anchor", "parts"))
    wanted = distinct.join(again, "anchor").select(
        F.col("one.id").alias("id"), F.struct("anchor", F.pmod("chunk", "parts").alias("salt"), "parts", "chunk", "copies",
                                              "one.first", "one.last").alias("w"))
    shards = (texts.join(wanted.groupBy("id").agg(F.collect_list("w").alias("wanted")), "id").dropDuplicates(["id"])
              .mapInArrow(extract, "anchor long, salt long, parts long, chunk long, copies long, text binary")
              .repartition("anchor", "salt").sortWithinPartitions("anchor", "salt"))
    found = stored(shards.mapInPandas(_search_shards(length), FOUND), "found")
    within = found.where("part < 0").select("anchor", "chunk", F.explode(F.arrays_zip("first", "last")).alias("s")).select(
        "anchor", "chunk", "s.first", "s.last")
    across = found.where("part >= 0").groupBy("anchor", "part").applyInPandas(
        _merge, "anchor long, chunk long, first long, last long")
    spans = within.union(across).select("anchor", "chunk", F.col("first").alias("a"), F.col("last").alias("b"))
    return (chunks.join(spans, ["anchor", "chunk"])
            .select("id", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last")))


def _texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Rows are told apart by key and text, so repeated keys do no harm."""
    return documents.select(F.xxhash64(key, text).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.col(key).alias("key"))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Every text without the passages of ``length`` bytes that start anywhere else too.

    Texts are UTF-8 bytes; a null text is empty, and shorter texts stay whole.
    Passages never cross texts, overlapping ones count, and all are judged on
    the input.  All copies go, the first one too; repeated rows are copies of
    each other.  Returns key, n_bytes, n_removed, n_spans (runs removed) and
    kept (binary: a cut may fall inside a character).
    """
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = []
            for value, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = value.as_py().encode()
                kept, at, runs, gone = [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"] + length) for s in spans or ()):
                    if first > at or not runs:
                        kept.append(data[at:first])
                        runs += 1
                        at = first
                    gone += max(0, last - at)
                    at = max(at, last)
                kept.append(data[at:])
                rows.append((len(data), gone, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]],
                ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(documents, key, text, length).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    kind = documents.schema[key].dataType.simpleString()
    return (_texts(documents, key, text).join(spans, "id", "left").select("key", "text", "spans")
            .mapInArrow(strip, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of 400 bytes that occur twice, with a digest of what is left."""
    clean = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return clean.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
