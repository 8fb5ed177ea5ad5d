"""Largest-inner-product search by counting collisions in sorted projections.

A block of vectors is indexed by the order of its vectors along many random
lines.  A window around the query's own projection is opened on every line; a
vector that lies in enough windows is compared exactly.  Widening all windows
rehashes the block without hashing anything again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from botsift.llm.packed import exchange, shuffle_partitions, task_function

LINES = 128
SPACING = 1000.0
#: Half width of a window for vectors within distance 1, and the share of windows such a vector misses at most.
WINDOW = 1.25
FIRST_RADIUS, WIDEN = 1.0, 1.15
#: The most vectors of a block and of one index in it, and the fewest of a block where tasks would be idle.
BLOCK_ROWS, PART_ROWS, LEAST_ROWS = 50_000, 16_000, 16_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


class ProjectionIndex:
    """The sorted projections of one block of vectors; ``longest`` bounds their length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 11):
        self.ids, self.vectors = ids, vectors
        unit = vectors / longest
        rest = np.sqrt(np.maximum(0.0, 1.0 - (unit * unit).sum(1)))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
        projected = (np.column_stack((unit, rest)) @ self.lines).T
        order = np.argsort(projected, axis=1)
        # All sorted lines in one ascending array: no projection comes near SPACING.
        self.sorted = (np.take_along_axis(projected, order, 1) + SPACING * np.arange(LINES)[:, None]).ravel()
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(order.shape[1], dtype=np.uint16)[None], 1)
        self._shifted, self._inside = np.empty_like(self.ranks), np.empty(self.ranks.shape, bool)
        self.longest = longest
        share = math.erf(WINDOW / math.sqrt(2))
        self.threshold = math.floor(LINES * share - 1.9 * math.sqrt(LINES * share * (1 - share)))

    def _collisions(self, at: np.ndarray, half: float) -> np.ndarray:
        line = np.arange(LINES)
        middle, size = at + SPACING * line, self.ranks.shape[1]
        low = (np.searchsorted(self.sorted, middle - half) - line * size).astype(np.uint16)
        high = (np.searchsorted(self.sorted, middle + half, side="right") - line * size).astype(np.uint16)
        np.subtract(self.ranks, low[:, None], out=self._shifted)  # ranks below the window wrap around
        np.less(self._shifted, (high - low)[:, None], out=self._inside)
        return np.add.reduce(self._inside.view(np.uint8), axis=0, dtype=np.uint8)

    def nearest(self, own: int, query: np.ndarray, k: int, least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest found, without the id ``own``; ties to smaller ids.

        With ``least``, only vectors of that inner product or more are looked for, so one
        width of the windows is enough.
        """
        length = float(np.sqrt((query * query).sum()))
        at, radius = (query / length) @ self.lines[:-1], FIRST_RADIUS
        if least is not None:
            radius = math.sqrt(max(0.0, 2.0 - 2.0 * least / (self.longest * length))) + 1e-6
        while True:
            every = radius >= 2.0  # no two unit vectors are further apart
            found = np.flatnonzero((every | (self._collisions(at, WINDOW * radius) >= self.threshold))
                                   & (self.ids != own)) if not every else np.flatnonzero(self.ids != own)
            close = self.vectors[found] @ query
            enough = (1.0 - radius * radius / 2.0) * self.longest * length
            if every or least is not None or np.count_nonzero(close >= enough) >= k:
                break
            radius *= WIDEN
        if len(found) > k:
            bar = np.partition(close, -k)[-k]
            found = found[close >= bar - 1e-9 * self.longest * length]
        scores = (self.vectors[found] * query).sum(1)  # one order of addition, so equal vectors tie
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _nearest_of_all(indexes: list[ProjectionIndex], own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest found in several indexes; each is asked only for what can still be among them."""
    ids, scores = indexes[0].nearest(own, query, k)
    for index in indexes[1:]:
        more = index.nearest(own, query, k, float(scores[-1]) if len(scores) == k else None)
        ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
    return ids, scores


def _search_block(batches: Iterator[pa.RecordBatch], longest: float, k: int) -> Iterator[pa.RecordBatch]:
    """Index the vectors at the start of a partition, then answer the queries that follow them."""
    ids, vectors, indexes = [], [], []
    for batch in batches:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        own, rows = batch.column("id").to_numpy(), batch.column("v")
        rows = rows.flatten().to_numpy().reshape(len(own), -1) if len(own) else np.zeros((0, 1))
        if not asks.all():
            ids.append(own[~asks])
            vectors.append(rows[~asks])
        if asks.any() and ids:
            # A hash deals blocks of nearly even size; a part keeps ranks within 16 bits.
            held, held_ids = np.concatenate(vectors), np.concatenate(ids)
            indexes = [ProjectionIndex(held_ids[i:i + PART_ROWS], held[i:i + PART_ROWS], longest)
                       for i in range(0, len(held), PART_ROWS)]
            ids, vectors = [], []
        found = [(query, *_nearest_of_all(indexes, query, row, k)) for query, row in zip(own[asks], rows[asks]) if indexes]
        if found:
            query = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate([f[i] for f in found])) for i in (1, 2))],
                                             names=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, key: str = "vec_id",
                    column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for each vector whose id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, computed in double
    precision.  Search is approximate: on unit vectors over 0.9 of the true nearest
    are found; what is returned is exactly scored and ordered.  A vector is sent to one
    block of bounded size, which is indexed once.  Queries pass through each block a few
    at a time, so no task holds either side whole.

    Vectors that are null, zero or hold null or non-finite components, and rows
    without an id, take no part.  Rows that repeat an id count once (the smallest
    vector, if they differ).  All vectors have one length.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v"))).groupBy("id").agg(F.min("v").alias("v"))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    is_query = F.col("id") % every == 0
    size = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks = max(1, -(-size[0] // BLOCK_ROWS), min(shuffle_partitions(vectors.sparkSession), size[0] // LEAST_ROWS))
    longest = (size[1] or 1.0) * (1 + 1e-12)

    # Each vector goes to one block, and each query to all of them.  A block's own rows sort first.
    own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("part")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part")
    held = rows.select(own_block, F.lit(False).alias("asks"), "id", "v")
    asked = rows.where(is_query).select(every_block, F.lit(True).alias("asks"), "id", "v")
    dealt = exchange(held.unionAll(asked), blocks).sortWithinPartitions("asks")
    found = dealt.mapInArrow(task_function(_search_block, longest, k), "query_id long, vec_id long, score double")
    # A query has at most k rows from each block.
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
