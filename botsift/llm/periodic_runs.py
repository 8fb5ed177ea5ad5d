"""Periodic runs of words in texts, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words of a text, equal stretches
alike; a name is the pair of names of the stretch's halves.  Where a stretch of m words
comes again at most m words later, both lie within twice its length, and such occurrences
form an arithmetic progression whose difference is the smallest period there.  Each
progression is extended word by word as far as it goes, which gives a run.  A period q is
taken only from the shortest stretches that hold it (m / 2 < q <= m), so no run is found
twice.  Stretches that stand only once in their text are dropped on the way, so ordinary
text costs little more than its first two rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift.llm.packed import task_function
from botsift.llm.text_hashing import BASE, BYTE_VALUES, SPACE, mix, text_chunks

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the index of the text that holds it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[:-1][np.diff(offsets) > 0]
    begins[borders] = inside[1 + borders]
    ends[borders[1:] - 1] = inside[borders[1:]]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, side="right") - 1


def _word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word and its text, so that equal words of different texts differ."""
    position = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, BASE, np.uint64))
    values = np.where(SPACE, np.uint64(0), BYTE_VALUES)[data] * powers[np.minimum(position, len(powers) - 1)]
    return mix(np.add.reduceat(values, starts) + mix(owner.astype(np.uint64) + BASE))


def _grouped(names: np.ndarray) -> np.ndarray:
    """Indexes ordered so that equal names stand together, each group in order of index."""
    low = np.uint64((1 << int(len(names)).bit_length()) - 1)
    packed = np.sort(mix(names.copy()) & ~low | np.arange(len(names), dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    together = packed[1:] & ~low == packed[:-1] & ~low
    if (together & (names[order[1:]] != names[order[:-1]])).any():
        return np.argsort(names, kind="stable")
    return order


def find_runs(names: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in a sequence, by start and then period.

    ``names`` are the words; texts that follow each other share none, and the longest has
    ``longest`` words.
    """
    size, found = 1, []
    at, table = np.arange(len(names)), np.zeros(len(names), np.int64)
    while len(at) and LEAST_PERIODS * (size // 2 + 1) <= longest:
        order = _grouped(names)
        same = names[order[1:]] == names[order[:-1]]
        ordered = at[order]
        gap = np.zeros(len(table), np.int64)
        gap[ordered[:-1][same]] = (ordered[1:] - ordered[:-1])[same]
        members = np.flatnonzero((gap > size // 2) & (gap <= size))
        if len(members):
            first = np.concatenate(([True], (np.diff(members) > 1) | (np.diff(gap[members]) != 0)))
            starts = np.flatnonzero(first)
            counts = np.diff(np.append(starts, len(members)))
            period = gap[members[starts]]
            length = counts - 1 + period + size
            enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append((members[starts][enough], length[enough], period[enough]))
        repeated = np.append(same, False) | np.insert(same, 0, False)
        table[:] = -1
        table[ordered[repeated]] = np.cumsum(np.insert(~same, 0, True))[repeated]
        at = np.flatnonzero(table[:len(table) - size] >= 0)
        at = at[table[at + size] >= 0]
        names = (table[at] << 32 | table[at + size]).astype(np.uint64)
        size *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The given words of each text, joined by one space."""
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    sizes = ends - starts + ~last
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    taken = np.append(data, np.uint8(32))[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
    taken[bounds[1:][~last] - 1] = 32
    offsets = bounds[np.searchsorted(owner, np.arange(texts + 1))]
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch, "text"):
            texts = len(offsets) - 1
            starts, ends, owner = word_bounds(data, offsets)
            begins = np.searchsorted(owner, np.arange(texts + 1))
            runs = (np.zeros(0, np.int64),) * 3
            if len(starts):
                runs = find_runs(_word_names(data, starts, ends, owner), int(np.diff(begins).max()))
            start, length, period = runs
            covered = np.zeros(len(starts) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, start + length, -1)
            kept = np.cumsum(covered)[:-1] == 0
            structs = pa.StructArray.from_arrays(
                [pa.array(start - begins[owner[start]]), pa.array(length), pa.array(period)], fields=list(RUN_TYPE))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, begins).astype(np.int32)), structs)
            collapsed = _joined(data, starts[kept], ends[kept], owner[kept], texts)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, texts), lists, collapsed.cast(pa.string())],
                                             names=["id", "runs", "collapsed"])


def collapse_runs(frame: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row (``key``, ``runs``, ``collapsed``) for each input row.

    Words are what white space (space and the control characters 9 to 13) separates, numbered
    from 0.  A run is a stretch of words with smallest period q that holds at least
    LEAST_WORDS words and LEAST_PERIODS periods and that no word beside it continues.  ``runs``
    lists start, length and period by start, then period.  ``collapsed`` joins by one space the
    words that no run holds after its first period.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Repeated rows and
    null keys are kept; other columns are left out.  A text is taken whole, and needs about
    100 bytes of memory for each of its bytes.
    """
    rows = frame.select(F.col(key).alias("id"), F.col(column).cast("string").alias("text"))
    found = rows.mapInArrow(task_function(_collapse), f"id {rows.schema['id'].dataType.simpleString()}, "
                            "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", key)


def run_digests(frame: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smallest period; a text without
    runs has nulls there.  ``exponent_milli`` is the length in thousandths of the period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(frame, key, column).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
