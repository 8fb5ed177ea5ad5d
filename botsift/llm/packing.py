"""Packing token ids into training sequences of balanced attention cost.

Each task packs the documents of a batch by itself, so nothing is shuffled.  A
document longer than a sequence first fills whole sequences.  What remains goes,
longest first, to the sequence that would cost least and has room for it.  The
cost of a piece is linear in its length plus its square, as attention is.  Where
no sequence has room for a remainder it is cut, so fewer than one sequence's
tokens are padding in each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from botsift.llm.byte_tokens import PATTERN, CachedEncoder, read_ranks
from botsift.llm.packed import kept, slices, task_function

LINEAR_COST = 1024.0
QUADRATIC_COST = 1.0
BATCH_TEXTS = 2_500


def pack_lengths(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold each token of each document once."""
    pieces, remainders, sequence = [], [], 0
    for document, length in enumerate(lengths):
        whole = length // size
        for i in range(whole):
            pieces.append((document, i * size, size, sequence, 0))
            sequence += 1
        if length % size:
            remainders.append((length % size, document, whole * size))
    remainders.sort(key=lambda r: (-r[0], r[1]))
    count = -(-sum(r[0] for r in remainders) // size)
    room, cost = np.full(count, size), np.zeros(count)
    for length, document, start in remainders:
        while length:
            fits = room >= length
            at = int(np.argmin(np.where(fits, cost, np.inf)) if fits.any() else np.argmax(room))
            taken = min(length, int(room[at]))
            pieces.append((document, start, taken, sequence + at, size - int(room[at])))
            room[at] -= taken
            cost[at] += LINEAR_COST * taken + QUADRATIC_COST * taken * taken
            start, length = start + taken, length - taken
    return pieces


def _encoder(ranks: dict[bytes, int]) -> CachedEncoder:
    plain = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return CachedEncoder(lambda part: np.array(plain.encode_ordinary(part.decode()), "<u4").tobytes(),
                         spaced_entries=600_000)


def _pack(batches: Iterator[pa.RecordBatch], vocabulary, key: str, size: int, end_id: int
          ) -> Iterator[pa.RecordBatch]:
    encoder = kept(key, lambda: _encoder(vocabulary.value))
    end = np.array([end_id], "<u4").tobytes()
    first = TaskContext.get().partitionId() << 36
    for batch in slices(batches, BATCH_TEXTS):
        ids = [encoder.encode(text.as_py() or "") + end for text in batch.column(1)]
        pieces = pack_lengths([len(x) // 4 for x in ids], size)
        if not pieces:
            continue
        document, start, length, sequence, offset = np.array(pieces, np.int64).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(document)), pa.array(start), pa.array(length),
             pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
             pa.array(np.array([len(x) // 4 for x in ids])[document]), pa.array(sequence + first), pa.array(offset)],
            names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        first += int(sequence.max()) + 1


def pack_documents(frame: DataFrame, ranks_path: str, size: int = 1024, end_id: int = 0,
                   key: str = "doc_id", column: str = "text") -> DataFrame:
    """Cut documents into pieces and lay them in sequences of at most ``size`` tokens.

    A document is the ids of its whole text followed by ``end_id``, so a null or
    empty text is ``end_id`` alone.  Returns one row for each piece: ``key``, start
    in its document, length, ids (little-endian 32-bit), doc_tokens, sequence_id
    and offset in the sequence.  The pieces of a sequence leave no gap.  Repeated
    rows and null keys are packed like any others; an empty table gives no rows.
    """
    vocabulary = frame.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = frame.select(F.col(key).alias("id"), F.col(column).cast("string").alias("text"))
    packed = rows.mapInArrow(
        task_function(_pack, vocabulary, ranks_path, size, end_id),
        f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", key)
