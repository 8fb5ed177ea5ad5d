"""Greedy word-piece lengths by a linear automaton, without building the pieces.

The automaton is a trie of the vocabulary.  Where a trie node has no next byte,
its failure link leads to the node of what is left after the longest pieces are
taken off, and the node stores how many pieces that is.  One pass over the bytes
of a word then sums those numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift.llm.byte_tokens import CachedEncoder, read_ranks
from botsift.llm.packed import kept, task_function


class LongestMatch:
    """Counts the pieces of greedy longest-match-first splitting in linear time.

    A byte that starts no piece counts as one piece of its own.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}
        known = {p for p in pieces if p} | {bytes([b]) for b in range(256)}
        ends, parents = [False], [(0, 0)]
        for piece in sorted(known, key=lambda p: (len(p), p)):
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(ends)
                    ends.append(False)
                    parents.append((node, byte))
                node = self.next[key]
            ends[node] = True
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        level = [0]
        children: list[list[int]] = [[] for _ in ends]
        for node in range(1, len(ends)):
            children[parents[node][0]].append(node)
        while level := [child for node in level for child in children[node]]:
            for node in level:
                if ends[node]:
                    self.popped[node] = 1
                    continue
                parent, byte = parents[node]
                count, at = self.popped[parent], self.fail[parent]
                while (following := self.next.get(at << 8 | byte)) is None:
                    count, at = count + self.popped[at], self.fail[at]
                self.fail[node], self.popped[node] = following, count

    def count(self, word: bytes) -> int:
        """How many pieces the word has."""
        node = total = 0
        following, fail, popped = self.next.get, self.fail, self.popped
        for byte in word:
            while (to := following(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
            node = to
        while node:
            total += popped[node]
            node = fail[node]
        return total


def _count(batches: Iterator[pa.RecordBatch], vocabulary, key: str) -> Iterator[pa.RecordBatch]:
    counter = kept(key, lambda: CachedEncoder(LongestMatch(vocabulary.value).count, combine=sum))
    for batch in batches:
        counts = [counter.encode(text.as_py() or "") for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["id", "n_tokens"])


def token_counts(frame: DataFrame, ranks_path: str, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row (``key``, ``n_tokens``) for each input row: greedy pieces in its whole text.

    The text is cut into words by the pattern of the vocabulary and each word into
    the longest pieces from its start.  Null and empty texts have 0; repeated rows
    and null keys are kept.
    """
    vocabulary = frame.sparkSession.sparkContext.broadcast(list(read_ranks(ranks_path)))
    rows = frame.select(F.col(key).alias("id"), F.col(column).cast("string").alias("text"))
    counted = rows.mapInArrow(task_function(_count, vocabulary, ranks_path),
                              f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long")
    return counted.withColumnRenamed("id", key)
