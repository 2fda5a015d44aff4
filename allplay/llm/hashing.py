"""Vectorised hashing of words and word shingles over many texts at once.

Texts are joined into one byte array, so that a numpy pass costs the same for a thousand short texts
as for one long one. A word's hash is a polynomial over its bytes, read off a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(n, b, dtype=np.uint64) for b in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches so that each piece holds about CHUNK_BYTES of text, or one longer text; null is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).fill_null(b"")
        ends = np.cumsum([len(x) for x in texts.to_pylist()]) if len(texts) else np.zeros(0, int)
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first).to_pylist()
            first = last


def hashed_words(texts: list[bytes], inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and for each text the place of its first word (plus the total).

    ``inside`` says for each byte whether it belongs to words; A-Z count as a-z.
    """
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
    within = inside[data]
    within[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = False
    edges = np.diff(within.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    size = max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    firsts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    return hashes, np.searchsorted(starts, firsts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` successive words; the whole sequence if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(_BASE) + words[i : len(words) - width + 1 + i])
    return np.unique(total)
