"""Texts of an Arrow column as flat NumPy arrays: bytes, words and word hashes.

Hashes of all words come from one running sum over the bytes, so the cost for
each byte is a few array operations and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_011)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RANDOM.integers(2**40, 2**62)) | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text that are hashed at once.
_STRETCH = 500_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more entry ends the last); nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` text bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = flat_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the bytes from each ``first`` up to its ``end``."""
    room = 1 << len(data).bit_length()
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, room)[:len(data)], out=running[1:])
    # A span's sum is shifted to its own start, so equal spans have equal hashes wherever they stand.
    return mixed((running[end] - running[first]) * _powers(_INVERSE, room)[first])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z lower-cased, and the number of its text. Words are what blanks and control blanks divide."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    solid = ~_BLANK[data]
    before = np.concatenate([[False], solid[:-1]])
    before[starts[:-1][starts[:-1] < len(data)]] = False
    after = np.concatenate([solid[1:], [False]])
    after[starts[1:][starts[1:] > 0] - 1] = False
    first, end = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    owner = np.searchsorted(starts, first, side="right") - 1
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        # A word's hash doesn't depend on its place, so a long text is hashed stretch by stretch.
        stop = max(at + 1, int(np.searchsorted(end, first[at] + _STRETCH, side="right")))
        low, high = int(first[at]), int(end[stop - 1])
        hashes[at:stop] = span_hashes(_LOWER[data[low:high]], first[at:stop] - low, end[at:stop] - low)
        at = stop
    return hashes, owner


def shingle_hashes(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of every run of ``width`` words; a shorter text gives one run of all its words."""
    n = len(words)
    found = []
    if n >= width:
        at = np.flatnonzero(owner[:n - width + 1] == owner[width - 1:])
        found.append((at, width))
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    lengths = np.diff(firsts, append=n)
    found += [(firsts[lengths == k], k) for k in range(1, width)]
    hashes = [mixed(sum((words[at + j] * _PLACES[j] for j in range(k)), np.uint64(k))) for at, k in found]
    at = np.concatenate([a for a, _ in found])
    order = np.argsort(at, kind="stable")
    return np.concatenate(hashes)[order], owner[at[order]], at[order]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])
