"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash answers pre-tokens that are in the vocabulary as a whole.
The others start as linked single bytes, and a heap yields the adjacent pair of
lowest rank until none can be merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from botsift.llm.byte_tokens import CachedEncoder, read_ranks
from botsift.llm.packed import kept, slices, task_function


BATCH_TEXTS = 1_000


class PerfectHash:
    """Minimal perfect hash from n distinct byte strings to the slots 0 to n - 1.

    Keys fall into small buckets.  Each bucket, largest first, gets the first
    displacement that sends its keys to free slots; a bucket of one key names its
    slot directly.
    """

    def __init__(self, keys: list[bytes], per_bucket: int = 2):
        self.size = len(keys)
        self.buckets = max(1, self.size // per_bucket)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            members[xxhash.xxh3_64_intdigest(key) % self.buckets].append(i)
        self.displacement = [0] * self.buckets
        self.key_at: list[int] = [-1] * self.size
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        free = None
        for bucket in order:
            own = members[bucket]
            if len(own) > 1:
                seed = 1
                while True:
                    slots = [xxhash.xxh3_64_intdigest(keys[i], seed) % self.size for i in own]
                    if len(set(slots)) == len(own) and all(self.key_at[s] < 0 for s in slots):
                        break
                    seed += 1
                self.displacement[bucket] = seed
            elif own:
                free = free if free is not None else iter([s for s in range(self.size) if self.key_at[s] < 0])
                slots = [next(free)]
                self.displacement[bucket] = -slots[0] - 1
            else:
                continue
            for i, slot in zip(own, slots):
                self.key_at[slot] = i

    def slot(self, key: bytes) -> int:
        """The slot of a member; any slot for other strings, so callers compare the key."""
        seed = self.displacement[xxhash.xxh3_64_intdigest(key) % self.buckets]
        return -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size


class BytePairEncoder:
    """Encodes one pre-token by the ranks of a vocabulary that holds all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.whole = PerfectHash(self.tokens)
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.merged: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << 32 | right] = rank

    def lookup(self, part: bytes) -> int | None:
        """The id of a pre-token that is one token."""
        i = self.whole.key_at[self.whole.slot(part)]
        return self.ids[i] if self.tokens[i] == part else None

    def merge(self, part: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
        merged = self.merged.get
        ids = [self.single[b] for b in part]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [rank << 32 | i for i in range(end - 1)
                if (rank := merged(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if ids[i] < 0 or j >= end or merged(ids[i] << 32 | ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := merged(ids[i] << 32 | ids[k])) is not None:
                    heapq.heappush(heap, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := merged(ids[h] << 32 | ids[i])) is not None:
                heapq.heappush(heap, rank << 32 | h)
        return [i for i in ids if i >= 0]

    def encode_part(self, part: bytes) -> bytes:
        """The ids of a pre-token as little-endian 32-bit integers."""
        whole = self.lookup(part)
        return np.array(self.merge(part) if whole is None else [whole], "<u4").tobytes()


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], names=[*names, name])


def _encode(batches: Iterator[pa.RecordBatch], vocabulary, key: str, column: str,
            output: str) -> Iterator[pa.RecordBatch]:
    encoder = kept(key, lambda: CachedEncoder(BytePairEncoder(vocabulary.value).encode_part))
    for batch in slices(batches, BATCH_TEXTS):
        found = [encoder.encode(text.as_py() or "") for text in batch.column(column)]
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found], dtype=np.int64))).astype(np.int32)
        ids = np.frombuffer(b"".join(found), "<i4")
        yield _replace(batch, output, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))


def _decode(batches: Iterator[pa.RecordBatch], vocabulary, column: str, output: str) -> Iterator[pa.RecordBatch]:
    ranks = vocabulary.value
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = pa.array(tokens, pa.large_binary())
    for batch in batches:
        ids = batch.column(column)
        bounds = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)))
        pieces = table.take(ids.flatten())
        if pieces.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
        texts = pa.Array.from_buffers(pa.large_binary(), len(batch),
                                      [None, pa.py_buffer(ends[bounds].copy()), pieces.buffers()[2]])
        yield _replace(batch, output, texts.cast(pa.binary()))


def _schema(frame: DataFrame, output: str, kind: str) -> str:
    kept = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in frame.schema if f.name != output]
    return ", ".join([*kept, f"`{output}` {kind}"])


def encode(frame: DataFrame, ranks_path: str, column: str = "text", output: str = "ids") -> DataFrame:
    """Add the token ids of each whole text; a null text is encoded as an empty one.

    ``ranks_path`` names a vocabulary file of lines ``base64 rank`` with all
    single bytes; its size bounds the broadcast.  No special tokens are known.  A
    column called ``output`` is replaced; all others, and repeated rows, are kept.
    """
    vocabulary = frame.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return frame.mapInArrow(task_function(_encode, vocabulary, ranks_path, column, output),
                            _schema(frame, output, "array<int>"))


def decode(frame: DataFrame, ranks_path: str, column: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for; null ids give no bytes.

    An id outside the vocabulary fails the job.
    """
    vocabulary = frame.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return frame.mapInArrow(task_function(_decode, vocabulary, column, output), _schema(frame, output, "binary"))
