"""Vectorised hashing of the words of many texts at once.

Words are runs of bytes other than space and the control characters 9 to 13,
with A-Z in lower case.  All hashes have 64 bits and depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
WORD_VALUES = np.where(SPACE, np.uint64(0), _BYTE_VALUES[LOWER])
BYTE_VALUES = _BYTE_VALUES


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def text_chunks(batch: pa.RecordBatch, column: str, chunk_bytes: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows holding about ``chunk_bytes``; null texts are empty.

    A single longer text is one chunk of its own.
    """
    values = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(values))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the index of the text that holds it."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    data, starts = data[starts[0]:], starts - starts[0]
    position = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.full(int(position.max()) + 1, BASE, np.uint64))
    hashes = mix(np.add.reduceat(WORD_VALUES[data] * powers[position], starts))
    return hashes, owner


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    words, owner = word_hashes(data, offsets)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * BASE + words[i:i + len(runs)]
    runs = mix(runs)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(runs[a:b - size + 1]))
        else:
            value = np.full(int(b > a), b - a, np.uint64)
            for i in range(a, b):
                value = value * BASE + words[i]
            found.append(mix(value))
    return found
