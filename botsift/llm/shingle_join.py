"""Texts whose sets of word shingles overlap, and the groups they form.

The join is exact and never pairs a text with all others:

1. Equal sets become one set, so copies cost nothing further.
2. A shingle that only one set holds can't be in an overlap.  Sets are kept if
   enough of their shingles are shared for any link at all; most are not.
3. Two linked sets share one of their few rarest shared shingles.  Linking each such
   shingle's sets to one of them gives groups that no link can leave.
4. Inside a group a T-occurrence search finds the links.  It merges a set's short
   inverted lists, and looks up only what those leave possible in the long ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift.llm.components import connected_components, reliable
from botsift.llm.packed import Layout, destination, exchange, groups, shuffle_partitions, task_function
from botsift.llm.text_hashing import mix, shingle_sets, text_chunks

CHUNK_BYTES = 4 << 20
#: At most this many shingles are frequent enough to be sent to every task.
FREQUENT = 500_000
#: Shingles that one search holds; larger groups are searched in pairs of blocks.
BLOCK_SHINGLES = 3_000_000

POSTING = Layout(shingle="u8", owner="u8", shared="u1")


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a set of hashes, never 0."""
    with np.errstate(over="ignore"):
        total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0]) | 1


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, data, offsets in text_chunks(batch, "text", CHUNK_BYTES) for s in shingle_sets(data, offsets, size)]
        ids = np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids)],
                                         names=["id", "n_shingles", "set_id"])


def _postings(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Shingles shared within a chunk go on with their sets; of each only a mark, with owner 0,
    is sent to be compared, so a frequent shingle is no heavier than the number of chunks."""
    for batch in batches:
        for _, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
            sets = {_set_id(s): s for s in shingle_sets(data, offsets, size) if len(s)}
            if not sets:
                continue
            shingle = np.concatenate(list(sets.values()))
            owner = np.repeat(np.array(list(sets), np.uint64), [len(s) for s in sets.values()])
            order = np.argsort(shingle)
            starts = groups(shingle[order])
            several = np.diff(np.append(starts, len(order))) > 1
            shared = np.zeros(len(order), bool)
            shared[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
            marks = shingle[order[starts[several]]]
            yield from POSTING.pack(
                np.concatenate((destination(np.where(shared, owner, shingle), parts), destination(marks, parts))),
                shingle=np.concatenate((shingle, marks)), owner=np.concatenate((owner, np.zeros_like(marks))),
                shared=np.concatenate((shared, np.zeros(len(marks), bool))))


def _keep_shared(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    rows = POSTING.unpack(batches)
    known = rows["shared"] == 1
    shingle, owner = rows["shingle"][~known], rows["owner"][~known]
    order = np.argsort(shingle)
    shingle, owner = shingle[order], owner[order]
    starts = groups(shingle)
    if len(starts):
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(shingle)))) & (owner != 0)
        shingle, owner = shingle[kept], owner[kept]
    shingle, owner = np.concatenate((shingle, rows["shingle"][known])), np.concatenate((owner, rows["owner"][known]))
    yield from POSTING.pack(destination(owner, parts), shingle=shingle, owner=owner, shared=np.ones(len(owner), np.uint8))


def _by_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = POSTING.unpack(batches)
    order = np.lexsort((rows["shingle"], rows["owner"]))
    shingle, owner = rows["shingle"][order], rows["owner"][order]
    if not len(owner):
        return
    new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])))
    shingle, owner = shingle[new], owner[new]
    starts = groups(owner)
    for first in range(0, len(starts), 5000):
        own = np.append(starts, len(owner))[first:first + 5001]
        lists = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), pa.array(shingle[own[0]:own[-1]].view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(owner[own[:-1]].view(np.int64)), lists], names=["set_id", "shared"])


def _rarest(batches: Iterator[pa.RecordBatch], frequent, share: int) -> Iterator[pa.RecordBatch]:
    """The shared shingles of which linked sets have one in common: all but the last T - 1 by frequency."""
    shingles, counts = frequent.value
    for batch in batches:
        found = []
        for size, own in zip(batch.column(1).to_pylist(), batch.column(2)):
            own = own.values.to_numpy()
            at = np.searchsorted(shingles, own)
            at[at == len(shingles)] = 0
            often = np.where(shingles[at] == own, counts[at], 0) if len(shingles) else np.zeros(len(own))
            found.append(own[np.lexsort((own, often))][:len(own) + 1 - math.ceil(share * size / 100)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["set_id", "shingles"])


class OverlapSearch:
    """T-occurrence search over inverted lists of a group of sets."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, share: int):
        self.sizes, self.share = sizes, share
        lengths = [len(s) for s in sets]
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
        order = np.argsort(values, kind="stable")
        starts = groups(values[order])
        self.lists, self.bounds = owner[order], np.append(starts, len(order))
        place = np.empty(len(order), np.int64)
        place[order] = np.repeat(np.arange(len(starts)), np.diff(self.bounds))
        self.keys = np.split(place, np.cumsum(lengths)[:-1])

    def linked(self, own: int) -> np.ndarray:
        """The other sets whose overlap with ``own`` reaches the share of the union."""
        keys = self.keys[own]
        lengths = self.bounds[keys + 1] - self.bounds[keys]
        keys = keys[np.argsort(lengths, kind="stable")]
        needed = math.ceil(self.share * int(self.sizes[own]) / 100)
        if len(keys) < needed:
            return np.zeros(0, np.int64)
        longest = int(lengths.max())
        aside = min(needed - 1, int(needed / (0.05 * math.log2(longest + 1) + 1)))
        short, long = keys[:len(keys) - aside], keys[len(keys) - aside:]
        merged = np.concatenate([self.lists[self.bounds[k]:self.bounds[k + 1]] for k in short])
        found, counts = np.unique(merged, return_counts=True)
        fits = (counts >= needed - aside) & (found != own)
        found, counts = found[fits], counts[fits]
        for left, k in zip(range(len(long) - 1, -1, -1), long):
            if not len(found):
                break
            members = self.lists[self.bounds[k]:self.bounds[k + 1]]
            at = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts = counts + (members[at] == found)
            possible = counts + left >= needed
            found, counts = found[possible], counts[possible]
        union = self.sizes[own] + self.sizes[found] - counts
        return found[100 * counts >= self.share * union]


def group_sets(sets: list[np.ndarray], sizes: np.ndarray, share: int) -> np.ndarray:
    """For each set the smallest index that it reaches by links.

    Sets in the largest group so far need no search of their own: their links
    outside it are found from the other side.
    """
    search, label = OverlapSearch(sets, sizes, share), np.arange(len(sets))
    waiting = np.ones(len(sets), bool)
    while True:
        outside = np.flatnonzero(waiting & (label != np.bincount(label).argmax()))
        if not len(outside):
            return label
        own = outside[0]
        waiting[own] = False
        reached = np.unique(label[np.append(search.linked(own), own)])
        if len(reached) > 1:
            label[np.isin(label, reached)] = reached[0]


def near_duplicate_texts(frame: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, share: int = 75
                         ) -> DataFrame:
    """One row (``key``, n_shingles, component_id) for each row of ``frame``.

    Words are runs of anything but spaces and control characters 9 to 13, with A-Z in
    lower case.  A text's set holds its distinct runs of ``size`` words, or its whole
    sequence if that is shorter.  Two texts link when 100 times their common shingles
    is at least ``share`` times all their shingles; component_id is the smallest key
    reachable by links, nulls aside.  Texts that are null or without words have no
    shingles and link with nothing.  Repeated rows are texts of their own, and the key
    may be of any type that has an order.  Sets are compared by 64-bit hashes.
    """
    spark, parts = frame.sparkSession, shuffle_partitions(frame.sparkSession)
    rows = frame.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = reliable(rows.mapInArrow(task_function(_describe, size), f"id {kind}, n_shingles long, set_id long"))
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.min("id").alias("least"))

    postings = exchange(rows.select("text").mapInArrow(task_function(_postings, size, parts), POSTING.ddl), parts)
    shared = exchange(postings.mapInArrow(task_function(_keep_shared, parts), POSTING.ddl), parts).mapInArrow(
        _by_set, "set_id long, shared array<long>")
    possible = reliable(shared.join(sets, "set_id").where(100 * F.size("shared") >= share * F.col("n")).select(
        "set_id", "n", "shared"))

    total = possible.agg(F.sum(F.size("shared"))).first()[0] or 0
    often = possible.select(F.explode("shared").alias("s")).groupBy("s").count().where(
        F.col("count") > max(2, total // FREQUENT)).toArrow().sort_by("s")
    frequent = spark.sparkContext.broadcast((often["s"].to_numpy(), often["count"].to_numpy()))
    rarest = possible.mapInArrow(task_function(_rarest, frequent, share), "set_id long, shingles array<long>").select(
        "set_id", F.explode("shingles").alias("s"))
    least = rarest.groupBy("s").agg(F.min("set_id").alias("b"), F.count("*").alias("sets")).where("sets > 1")
    candidates = connected_components(rarest.join(least, "s").select(F.col("set_id").alias("a"), "b"))

    grouped = possible.join(candidates, F.col("set_id") == F.col("node"))
    blocks = grouped.groupBy("component").agg(
        F.ceil(F.sum(F.size("shared")) / BLOCK_SHINGLES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = grouped.join(blocks, "component").select("component", "set_id", "n", "shared", "blocks", own.alias("x"), other.alias("y"))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(8 * parts))).otherwise(
        F.xxhash64("component", F.least("x", "y"), F.greatest("x", "y")))

    def search(found: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in found.groupby("component"):
            ids = group["set_id"].to_numpy()
            label = group_sets(group["shared"].to_list(), group["n"].to_numpy(), share)
            links.append(pd.DataFrame({"a": ids, "b": ids[label]}))
        return pd.concat(links)

    links = cells.withColumn("cell", cell).groupBy("cell").applyInPandas(search, "a long, b long")
    joined = connected_components(links)
    placed = sets.join(joined, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "least", F.coalesce("component", "set_id").alias("component"))
    names = placed.join(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return described.join(names.select("set_id", "component_id"), "set_id", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
