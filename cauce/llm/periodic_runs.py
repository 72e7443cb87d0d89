"""Find stretches of text that repeat themselves with a fixed period, and keep one period of each.

A run is a stretch of words in which words one period apart are equal, at least
three periods long, that no neighbouring word continues.  Short periods are
found by comparing the text with itself, shifted by each of them.  For longer
periods, scale by scale, blocks of words are hashed and the least hash of each
window is picked.  Windows one period apart hold the same blocks, so their
minima are one period apart as well: each pair of equal minima is the seed of a
run and is extended word by word in both directions.

Blocks are as long as the longest period of their scale.  Such a block occurs
only once in each period of a run, so no run is missed, however repetitive its
words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.text_arrays import mixed, pieces, sliding_min

#: Periods up to this one are found by shifting the text.
_SHIFTED = 8
REPEATS = 3


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First word and end of the stretch around ``at`` in which words ``period`` apart are equal."""
    low, width = at, 64
    while low:
        start = max(0, low - width)
        differs = np.flatnonzero(words[start:low] != words[start + period:low + period])
        if len(differs):
            low = start + int(differs[-1]) + 1
            break
        low, width = start, width * 2
    high, width, last = at, 64, len(words) - period
    while high < last:
        stop = min(last, high + width)
        differs = np.flatnonzero(words[high:stop] != words[high + period:stop + period])
        if len(differs):
            high += int(differs[0])
            break
        high, width = stop, width * 2
    return low, high + period


def _by_shifting(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.diff(same)
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    long = end - first >= REPEATS * period
    yield from zip(first[long].tolist(), end[long].tolist(), [period] * int(long.sum()))


def _by_minima(words: np.ndarray, blocks: np.ndarray, least: int, most: int) -> Iterator[tuple[int, int, int]]:
    """Stretches with periods from ``least`` to ``most``; ``blocks`` has the hash of the ``most`` words from each place on."""
    window = 2 * least - most + 1
    if len(blocks) < window:
        return
    low = np.uint64((1 << len(blocks).bit_length()) - 1)
    minima = (sliding_min((blocks & ~low) | np.arange(len(blocks), dtype=np.uint64), window) & low).astype(np.int64)
    places = minima[np.concatenate([[True], minima[1:] != minima[:-1]])]
    places = places[np.argsort(blocks[places], kind="stable")]
    again = blocks[places[1:]] == blocks[places[:-1]]
    first, period = places[:-1][again], np.diff(places)[again]
    fits = (period >= least) & (period <= most)
    first, period = first[fits], period[fits]
    covered: dict[int, int] = {}
    for i in np.argsort(first):
        at, p = int(first[i]), int(period[i])
        if at + p >= covered.get(p, 0):
            start, end = _stretch(words, at, p)
            covered[p] = end
            if end - start >= REPEATS * p:
                yield start, end, p


def runs_of(words: np.ndarray, ends: np.ndarray, least_words: int) -> np.ndarray:
    """Start, end and period of all runs, by start and period.

    ``words`` holds whole numbers, equal for equal words.  Texts follow each
    other, the longest first, each closed by a number of its own; ``ends`` has the
    place after each text's closing number.
    """
    found = [run for period in range(1, _SHIFTED + 1) if len(words) > period for run in _by_shifting(words, period)]
    sizes = np.diff(ends, prepend=0) - 1
    doubled, width = mixed(words.astype(np.uint64)), 1
    least = _SHIFTED + 1
    while len(sizes) and REPEATS * least <= sizes[0]:
        # Shorter texts have no run of such a period; they come last and are left out from here on.
        reach = int(ends[np.count_nonzero(sizes >= REPEATS * least) - 1])
        words, doubled = words[:reach], doubled[:reach - width + 1]
        most = least * 3 // 2
        while 2 * width <= most:
            doubled = mixed(doubled[:-width] * np.uint64(0x9E3779B97F4A7C15) + doubled[width:])
            width *= 2
        rest = most - width
        blocks = mixed(doubled[:len(doubled) - rest] * np.uint64(0xD6E8FEB86659FD93) + doubled[rest:])
        found += _by_minima(words, blocks, least, most)
        least = most + 1
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    # A stretch also repeats with multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: pa.Array, least_words: int) -> list[tuple[int, list[dict], str]]:
    """For each text its number of words, its runs, and the words that are left."""
    split = [(t.as_py() or "").encode().split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    codes, _ = pd.factorize(np.array([w for i in order for w in split[i]], dtype=object))
    ends = np.cumsum([len(split[i]) + 1 for i in order])
    words = np.insert(codes.astype(np.int64), ends - np.arange(1, len(ends) + 1), -np.arange(1, len(ends) + 1))
    runs = runs_of(words, ends, least_words)
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    out: list[tuple[int, list[dict], str]] = [(0, [], "")] * len(split)
    bounds = np.searchsorted(owner, np.arange(len(order) + 1))
    for n, i in enumerate(order):
        mine = runs[bounds[n]:bounds[n + 1]]
        offset = int(ends[n]) - len(split[i]) - 1
        kept = split[i]
        if len(mine):
            change = np.zeros(len(kept) + 1, np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2] - offset, 1)
            np.add.at(change, mine[:, 1] - offset, -1)
            kept = [w for w, gone in zip(kept, np.cumsum(change)) if not gone]
        out[i] = (len(split[i]), [{"start": s - offset, "length": e - s, "period": p} for s, e, p in mine.tolist()],
                  b" ".join(kept).decode())
    return out


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 24) -> DataFrame:
    """key, n_words, runs and text: every text with only the first period of each run left.

    Words are what ASCII blanks divide; a run has ``least_words`` words or more
    and three periods or more, and its period is the smallest.  runs has start
    (word number from 0), length and period, by start and period.  Runs may
    overlap; a word goes if any run has it after its first period.  The words
    left are joined by single blanks.  Null and empty texts have no words and no
    runs; repeated rows and rows without a key are treated one by one.  A text
    is worked on as a whole, in about thirty times its size of memory.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 500_000):
            n, runs, kept = zip(*_collapsed(batch.column("text"), least_words))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.string())],
                                             ["key", "n_words", "runs", "text"])

    schema = f"key {documents.schema[key].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(collapse, schema)
            .select(F.col("key").alias(key), "n_words", "runs", F.col("text").alias(text)))


def strongest(runs: Column) -> Column:
    """The run that repeats most often, counting parts of a period; of equals the first, then the one with the shorter period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))


def run_summary(collapsed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One line for each text of ``collapse_runs``: its number of runs, the strongest one, and digests of all runs and of what is left."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("best", strongest(F.col("runs"))).select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(text, 256).alias("collapsed_sha256"), "n_words")
