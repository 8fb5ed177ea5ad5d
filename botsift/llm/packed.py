"""Arrays that cross a shuffle as packed binary rows.

Operations on single shingles, tokens or text positions handle billions of
small records.  One Spark row for each would cost more than the work itself, so
a task sorts its records by destination and sends one row per destination, each
column holding the bytes of an array.  Spark still partitions, spills, retries
and moves these rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class Layout:
    """Names and NumPy types of the arrays in a packed row."""

    def __init__(self, **dtypes: str):
        self.dtypes = {name: np.dtype(t) for name, t in dtypes.items()}
        self.ddl = ", ".join(["part int", *(f"{name} binary" for name in dtypes)])

    def pack(self, part: np.ndarray, **arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One batch with a row for each value of ``part``; nothing for no records."""
        if not len(part):
            return
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        bounds = np.append(starts, len(part))
        columns = [pa.array(part[starts].astype(np.int32))]
        for name, dtype in self.dtypes.items():
            values = np.ascontiguousarray(arrays[name][order], dtype=dtype)
            offsets = (bounds * dtype.itemsize).astype(np.int32)
            columns.append(pa.Array.from_buffers(pa.binary(), len(starts),
                                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
        yield pa.RecordBatch.from_arrays(columns, names=["part", *self.dtypes])

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        """The records of all rows of a partition, as one array per column."""
        found: dict[str, list[np.ndarray]] = {name: [] for name in self.dtypes}
        for batch in batches:
            for name, dtype in self.dtypes.items():
                found[name] += [np.frombuffer(v.as_buffer(), dtype) for v in batch.column(name)]
        return {name: np.concatenate(v) if v else np.zeros(0, self.dtypes[name]) for name, v in found.items()}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exchange(rows: DataFrame, parts: int) -> DataFrame:
    """Bring packed rows with equal ``part`` (0 to ``parts`` - 1) into one partition each."""
    return rows.repartitionById(parts, "part")


def destination(keys: np.ndarray, parts: int) -> np.ndarray:
    """An even destination for each 64-bit key, from bits that hashes leave random."""
    kind = np.uint16 if parts < 1 << 16 else np.uint32
    return ((keys >> np.uint64(33)) % np.uint64(parts)).astype(kind)


def groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1])))


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a task holds at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


#: What a Python worker keeps from one task of a function to the next, such as a cache.
_KEPT: dict[str, Any] = {}
_KEPT_BY: list[str] = [""]


def keep_for(function: str) -> None:
    if _KEPT_BY[0] != function:
        _KEPT.clear()
        _KEPT_BY[0] = function


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The object of that name made by an earlier task of the same function, or a new one."""
    if name not in _KEPT:
        _KEPT[name] = make()
    return _KEPT[name]


def task_function(function: Callable, *args) -> Callable:
    """A function of the batches alone, for ``mapInArrow``; frees what tasks of others have kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from botsift.llm import packed  # the worker's module, not a pickled copy of its variables
        packed.keep_for(f"{function.__module__}.{function.__qualname__}")
        return function(batches, *args)
    return run
