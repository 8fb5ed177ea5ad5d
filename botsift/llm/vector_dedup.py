"""Near-duplicate vectors by p-stable hashing, with exact cosine checks.

Vectors of length 1 are projected on random Gaussian directions, shifted and cut
into steps.  Vectors that share all steps of a table meet in one bucket.  Each
table misses a pair with a known probability, so the number of tables follows
from the recall asked for.

Buckets are counted first.  One that is too large for a task is cut into blocks of
vectors, and each pair of blocks meets in a cell of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import FloatType

from botsift.llm.components import connected_components, local_components, reliable
from botsift.llm.packed import Layout, destination, exchange, groups, shuffle_partitions, task_function
from botsift.llm.text_hashing import BASE, mix
from botsift.llm.vector_search import usable

STEP = 2.0
BUCKET_ROWS = 32.0
BLOCK = 2048
# Vectors of a bucket that one task compares; larger buckets are cut into blocks of this size.
CELL_ROWS = 1 << 14
# Buckets that can be cut at most: their list is broadcast.
MOST_CUT = 1 << 20
# Bytes of vectors that are packed at once.
PACKED_BYTES = 1 << 26
SIZES = Layout(bucket="u8", n="i8")


def same_step(distance: float, step: float = STEP) -> float:
    """Probability that two vectors at a distance fall in one step of a random projection."""
    t = step / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_shape(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """(projections in a table, tables): unrelated vectors share buckets of about BUCKET_ROWS
    rows, and a pair at ``cosine`` is in no common bucket with probability ``missed`` at most."""
    near, far = same_step(math.sqrt(2 - 2 * cosine)), same_step(math.sqrt(2))
    projections = max(1, round(math.log(max(rows / BUCKET_ROWS, 1.0)) / -math.log(far)))
    return projections, max(1, math.ceil(math.log(missed) / math.log(1 - near**projections)))


class Tables:
    """The hash tables; ``keys`` gives the bucket of each vector in each of them."""

    def __init__(self, dimensions: int, projections: int, tables: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(dimensions, tables * projections))
        self.shifts = rng.uniform(0, STEP, tables * projections)
        self.shape = (tables, projections)

    def keys(self, unit: np.ndarray) -> np.ndarray:
        steps = np.floor((unit @ self.directions + self.shifts) / STEP).astype(np.int64).view(np.uint64)
        steps = steps.reshape(len(unit), *self.shape)
        key = np.broadcast_to(np.arange(self.shape[0], dtype=np.uint64), steps.shape[:2]).copy()
        for i in range(self.shape[1]):
            key = mix(key * BASE + steps[:, :, i])
        return key


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _buckets(batch: pa.RecordBatch, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a batch and their buckets in all tables, apart for each label."""
    vectors = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
    label = batch.column(1).to_numpy().astype(np.int64).view(np.uint64)
    return vectors, mix(Tables(vectors.shape[1], *shape).keys(_unit(vectors)) + mix(label)[:, None])


def _count(batches: Iterator[pa.RecordBatch], shape: tuple[int, int], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            bucket, n = np.unique(_buckets(batch, shape)[1], return_counts=True)
            yield from SIZES.pack(destination(bucket, parts), bucket=bucket, n=n)


def _large(batches: Iterator[pa.RecordBatch], more_than: int) -> Iterator[pa.RecordBatch]:
    rows = SIZES.unpack(batches)
    order = np.argsort(rows["bucket"])
    starts = groups(rows["bucket"][order])
    if len(starts):
        n = np.add.reduceat(rows["n"][order], starts)
        bucket = rows["bucket"][order][starts].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(bucket[n > more_than]), pa.array(n[n > more_than])], names=["bucket", "n"])


def _hash(batches: Iterator[pa.RecordBatch], layout: Layout, kind: str, shape: tuple[int, int], parts: int, cut
          ) -> Iterator[pa.RecordBatch]:
    """Each vector once for every table, and in a bucket of several blocks once for each of them."""
    large, blocks = cut.value
    for batch in batches:
        if not len(batch):
            continue
        vectors, keys = _buckets(batch, shape)
        values = np.ascontiguousarray(vectors, kind).view(layout.dtypes["values"]).ravel()
        names, copies, keys = batch.column(0).to_numpy(), batch.column(2).to_numpy(), keys.ravel()
        times = np.ones(len(keys), np.int64)
        if len(large):
            at = np.minimum(np.searchsorted(large, keys), len(large) - 1)
            times = np.where(large[at] == keys, blocks[at], 1)
        before = np.cumsum(times) - times
        run = before // max(1, PACKED_BYTES // layout.dtypes["values"].itemsize)
        for own in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(run)) + 1):
            other = np.arange(times[own].sum()) - np.repeat(before[own] - before[own[0]], times[own])
            own = np.repeat(own, times[own])
            row = own // shape[1]
            block = (mix(names[row].view(np.uint64)) % times[own].astype(np.uint64)).astype(np.int64)
            pair = (np.minimum(block, other) * times[own] + np.maximum(block, other)).astype(np.uint64)
            cell = np.where(times[own] > 1, mix(keys[own] + mix(pair + BASE)), keys[own])
            yield from layout.pack(
                destination(cell, parts), bucket=cell, table=own % shape[1], side=np.sign(other - block),
                vector=names[row], copies=copies[row], values=values[row])


def _compare(batches: Iterator[pa.RecordBatch], layout: Layout, kind: str, shape: tuple[int, int], cosine: float
             ) -> Iterator[pa.RecordBatch]:
    """Partial link counts and, with ``links`` 0, the links that connect each bucket.

    ``side`` tells the two blocks of a cell apart; pairs within one of them are compared elsewhere.
    """
    rows = layout.unpack(batches)
    order = np.argsort(rows["bucket"], kind="stable")
    starts = groups(rows["bucket"][order])
    tables = None
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        if b - a < 2:
            continue
        own = order[a:b]
        unit = _unit(rows["values"][own].view(kind).reshape(b - a, -1))
        tables = tables or Tables(unit.shape[1], *shape)
        keys, here, side = tables.keys(unit), rows["table"][own[0]], rows["side"][own]
        links, near = np.zeros(b - a, np.int64), np.arange(b - a)
        for i in range(0, b - a, BLOCK):
            for j in range(i, b - a, BLOCK):
                x, y = np.nonzero(unit[i:i + BLOCK] @ unit[j:j + BLOCK].T >= cosine - 1e-12)
                x, y = x + i, y + j
                new = (x < y) & ((side[x] == 0) | (side[x] != side[y]))
                x, y = x[new], y[new]
                exact = np.concatenate([(unit[x[c:c + 65536]] * unit[y[c:c + 65536]]).sum(1)
                                        for c in range(0, len(x), 65536)] or [np.zeros(0)]) >= cosine
                x, y = x[exact], y[exact]
                first = np.ones(len(x), bool)  # a pair counts in the first table that joins it
                for t in range(here):
                    first &= keys[x, t] != keys[y, t]
                x, y = x[first], y[first]
                np.add.at(links, x, rows["copies"][own[y]])
                np.add.at(links, y, rows["copies"][own[x]])
                near = local_components(b - a, np.concatenate((np.arange(b - a), x)), np.concatenate((near, y)))
        vector = rows["vector"][own]
        some, joined = links > 0, near != np.arange(b - a)
        found.append((vector[some], np.zeros(some.sum(), np.int64), links[some]))
        found.append((vector[joined], vector[near[joined]], np.zeros(joined.sum(), np.int64)))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, missed: float = 0.001, key: str = "vec_id",
                           column: str = "embedding", label: str = "label") -> DataFrame:
    """One row for each vector: ``key``, n_links, component_id and kept.

    Two vectors link when their labels are equal and not null and their cosine, in
    double precision, is ``cosine`` or more.  A pair right at that cosine is missed
    with probability ``missed``, nearer pairs far more rarely; no pair below it
    links.  n_links counts other rows linked directly, component_id is the smallest
    id reachable and kept says that the row has it.

    Equal vectors are one vector with a number of copies until the end, so copies
    are never paired.  Vectors that are null, zero or hold null or non-finite
    components link with nothing.  Rows that repeat an id are vectors of their own,
    and a row without an id keeps a null component unless it links with one that
    has an id.  All vectors have one length.
    """
    spark, parts = vectors.sparkSession, shuffle_partitions(vectors.sparkSession)
    element = vectors.schema[column].dataType.elementType
    kind = "f4" if isinstance(element, FloatType) else "f8"
    rows = vectors.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"), F.col(column).cast(
        "array<float>" if kind == "f4" else "array<double>").alias("v"))
    fine = F.col("label").isNotNull() & usable(F.col("v"))
    rows = rows.withColumn("k", F.when(fine, F.xxhash64("label", "v")))
    classes = rows.where("k is not null").groupBy("k").agg(
        F.first("label").alias("label"), F.count("*").alias("copies"), F.first("v").alias("v"), F.min("id").alias("least"))
    largest, total = rows.where("k is not null").groupBy("label").agg(F.approx_count_distinct("k", 0.02).alias("n")).agg(
        F.max("n"), F.sum("n")).first()
    sample = rows.where("k is not null").select(F.size("v")).first()
    if sample is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    shape = table_shape(largest, cosine, missed)
    layout = Layout(bucket="u8", table="i4", side="i1", vector="i8", copies="i8", values=f"V{sample[0] * int(kind[1])}")
    hashable = classes.select("k", "label", "copies", "v")
    cell_rows = max(CELL_ROWS, 2 * total * shape[1] // MOST_CUT)
    large = exchange(hashable.mapInArrow(task_function(_count, shape, parts), SIZES.ddl), parts).mapInArrow(
        task_function(_large, cell_rows), "bucket long, n long").toArrow()
    bucket, n = large["bucket"].to_numpy().view(np.uint64), large["n"].to_numpy()
    order = np.argsort(bucket)
    cut = spark.sparkContext.broadcast((bucket[order], -(-n[order] // cell_rows)))
    hashed = hashable.mapInArrow(task_function(_hash, layout, kind, shape, parts, cut), layout.ddl)
    found = reliable(exchange(hashed, parts).mapInArrow(
        task_function(_compare, layout, kind, shape, cosine), "a long, b long, links long"))
    links = found.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("links = 0").select("a", "b"))
    placed = classes.select("k", "copies", "least").join(joined, F.col("k") == F.col("node"), "left").join(
        links, F.col("k") == F.col("a"), "left").select(
        "k", "least", F.coalesce("component", "k").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    result = rows.select("id", "k").join(placed.join(least, "component").select("k", "n_links", "component_id"), "k", "left")
    component = F.when(F.col("k").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
