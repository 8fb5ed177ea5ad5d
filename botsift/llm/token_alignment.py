"""How two vocabularies cut the same text, and which of their tokens overlap.

Token ends that both cuts share divide a text into groups.  Inside a group every token of
one vocabulary overlaps tokens of the other; each such pair is a link.  Most groups hold one
token of each side with the same bytes.  A table from each first id to the second id of the
same bytes settles those: they are counted in one vector as long as the vocabulary.  Only
the other pairs are shuffled to be counted.

Documents are read once.  A task numbers the different pairs of a block of documents and
keeps, for each document, those numbers and how often they occur.  When the counts of all
pairs are known, each block gets those of its own pairs back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from botsift.llm.byte_tokens import PATTERN, read_ranks
from botsift.llm.packed import kept, task_function
from botsift.session import fresh_path

#: Different words whose tokens a task remembers, characters of text it looks up at a time, and pairs of a block.
WORD_ENTRIES, PIECE_CHARACTERS, BLOCK_LINKS = 300_000, 1 << 20, 1 << 21
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
NAMES = ["block", "id", *COUNTS, "groups", "links", "pairs", "regular"]
TYPES = [pa.int64(), pa.null(), *[pa.int64()] * 4, pa.string(), pa.binary(),
         pa.list_(pa.struct([("pair", pa.int64()), ("documents", pa.int64())])), pa.list_(pa.int64())]
#: A single space that ends no token of either vocabulary but begins one of both.
_CUT = re.compile(r"(?<! ) (?! )")
_SPACE = "▁"


def _words(text: str) -> list[str]:
    """The parts of ``" " + text`` between such spaces, each without the space before it."""
    if "  " not in text and text[:1] != " ":
        return text.split(" ")
    first, *rest = _CUT.split(" " + text)
    return [first[1:], *rest] if first else rest


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces that end before such a space."""
    start = 0
    while cut := _CUT.search(text, start + PIECE_CHARACTERS):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class TokenPairs:
    """Tokens of both vocabularies for words, their groups and their links.

    What a word gives doesn't depend on its neighbours, so each is worked out once, and again
    only after WORD_ENTRIES others.
    """

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(_SPACE, " ").encode()
                             for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        by_bytes = {token: i for i, token in enumerate(self.second_bytes)}
        self.same = np.array([by_bytes.get(token, -1) for token in self.first_bytes])
        self.first_sizes = np.array([len(t) for t in self.first_bytes])
        self.second_sizes = np.array([len(t) for t in self.second_bytes])
        self.one_to_one = [f"{a}|{b}" for a, b in enumerate(self.same.tolist())]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.bounds, self.links = np.zeros(1, np.int64), np.zeros(0, np.uint64)

    def _encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Runs of words with their tokens; words that the second vocabulary changes have none."""
        text = " ".join(words)
        first = self.first.encode_ordinary(" " + text)
        second = self.second.encode(text) if text else [self.second.piece_to_id(_SPACE)]
        if b"".join([self.second_bytes[i] for i in second]) == b" " + text.encode():
            yield words, np.array(first), np.array(second)
        elif len(words) == 1:
            yield words, np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            yield from self._encode(words[:len(words) // 2])
            yield from self._encode(words[len(words) // 2:])

    def learn(self, words: Iterable[str]) -> None:
        """Work out the words that aren't known yet."""
        wanted = set(words)
        missing = [w for w in wanted if w not in self.known]
        if len(self.known) + len(missing) > WORD_ENTRIES:
            self.forget()
            missing = list(wanted)
        plain = [w for w in missing if w and w[0] != " " and w[-1] != " "]
        runs = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        runs += [[w] for w in missing if not w or w[0] == " " or w[-1] == " "]
        counts, links = [self.counts], [self.links]
        for run in runs:
            for encoded in self._encode(run):
                self._add(*encoded, counts, links)
        self.counts, self.links = np.concatenate(counts), np.concatenate(links)
        self.bounds = np.concatenate(([0], np.cumsum(self.counts[:, 3])))

    def _add(self, words: list[str], first: np.ndarray, second: np.ndarray, counts: list, links: list) -> None:
        for word in words:
            self.known[word] = len(self.known)
        if not len(first):
            self.texts.append("")
            counts.append(np.zeros((1, 4), np.int64))
            return
        first_ends, second_ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        ends = np.union1d(first_ends, second_ends)
        common = np.intersect1d(first_ends, second_ends, assume_unique=True)
        links.append(first[np.searchsorted(first_ends, ends)].astype(np.uint64) << np.uint64(32)
                     | second[np.searchsorted(second_ends, ends)].astype(np.uint64))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        until = np.stack([np.searchsorted(x, word_ends, side="right") for x in (first_ends, second_ends, common, ends)], 1)
        counts.append(np.diff(until, axis=0, prepend=0))
        groups, a, b = [], 0, 0
        ids, others, same = first.tolist(), second.tolist(), self.same
        for to_a, to_b in zip((np.searchsorted(first_ends, common) + 1).tolist(), (np.searchsorted(second_ends, common) + 1).tolist()):
            if to_a - a == 1 == to_b - b and same[ids[a]] == others[b]:
                groups.append(self.one_to_one[ids[a]])
            else:
                groups.append(",".join(map(str, ids[a:to_a])) + "|" + ",".join(map(str, others[b:to_b])))
            a, b = to_a, to_b
        start = 0
        for end in until[:, 2].tolist():
            self.texts.append(";".join(groups[start:end]))
            start = end

    def align(self, texts: list[str]) -> Iterator[tuple[np.ndarray, Iterator[str], np.ndarray, np.ndarray]]:
        """For each text its numbers of tokens, tokens, groups and links, its groups as text in parts, and its
        different links with how often each occurs."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            if len(text) > PIECE_CHARACTERS or size > PIECE_CHARACTERS:
                yield from self._measured(waiting)
                waiting, size = [], 0
            if len(text) > PIECE_CHARACTERS:
                parts = [next(self._measured([_words(piece)])) for piece in _pieces(text)]
                yield self._merged(parts)
            else:
                waiting.append(_words(text) if text else [])
                size += len(text)
        yield from self._measured(waiting)

    def _measured(self, texts: list[list[str]]) -> Iterator[tuple]:
        self.learn(word for words in texts for word in words)
        for words in texts:
            found = list(map(self.known.__getitem__, words))
            numbers, times = np.unique(np.array(found, np.int64), return_counts=True)
            counts = self.counts[numbers]
            if not found or not counts[:, 0].all():
                yield np.zeros(4, np.int64), [] if not found else None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
                continue
            sizes = counts[:, 3]
            at = np.arange(sizes.sum()) + np.repeat(self.bounds[numbers] - np.cumsum(sizes) + sizes, sizes)
            yield times @ counts, [self.texts[i] for i in found], *_summed(self.links[at], np.repeat(times, sizes))

    @staticmethod
    def _merged(parts: list[tuple]) -> tuple:
        counts, texts, links, times = zip(*parts)
        if any(t is None for t in texts):
            return np.zeros(4, np.int64), None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return sum(counts), [";".join(t) for t in texts], *_summed(np.concatenate(links), np.concatenate(times))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's values."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(values[order], starts)


def _rows(types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=NAMES)


def _align(batches: Iterator[pa.RecordBatch], vocabularies, name: str, keep_groups: bool) -> Iterator[pa.RecordBatch]:
    """A row for each document, one for each block with its irregular pairs, and last the vector of regular ones."""
    pairs: TokenPairs = kept(name, lambda: TokenPairs(*vocabularies.value))
    regular_documents = np.zeros(len(pairs.same), np.int64)
    block = TaskContext.get().partitionId() << 32
    types, rows, links, held = TYPES, [], [], 0

    def finished() -> pa.RecordBatch:
        codes = np.concatenate(links)
        numbers = (codes >> np.uint64(32)).astype(np.int64)
        regular = pairs.same[numbers] == (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
        regular_documents[:] += np.bincount(numbers[regular], minlength=len(regular_documents))
        others, at, documents = np.unique(codes[~regular], return_inverse=True, return_counts=True)
        numbers[~regular] = len(regular_documents) + at
        ends = np.cumsum([len(x) for x in links])
        table = [(block, *row[:-1], (n.astype("<u4").tobytes() + row[-1].astype("<u4").tobytes()), None, None)
                 for row, n in zip(rows, np.split(numbers, ends[:-1]))]
        listed = [{"pair": p, "documents": n} for p, n in zip(others.astype(np.int64).tolist(), documents.tolist())]
        return _rows(types, [*table, (block, *[None] * 7, listed, None)])

    for batch in batches:
        types = [TYPES[0], batch.column(0).type, *TYPES[2:]]
        keys, texts = batch.column(0).to_pylist(), [t.as_py() or "" for t in batch.column(1)]
        for key, (counts, groups, own, times) in zip(keys, pairs.align(texts)):
            text = ";".join(groups or [])
            if text and not keep_groups:
                text = hashlib.sha256(text.encode()).hexdigest()
            rows.append((key, *counts.tolist(), text, times))
            links.append(own)
            held += len(own) + 10
            if held > BLOCK_LINKS:
                yield finished()
                rows, links, held, block = [], [], 0, block + 1
    if rows:
        yield finished()
    if regular_documents.any():
        yield _rows(types, [(block, *[None] * 8, regular_documents.tolist())])


def _count(documents: pa.Table, pairs: pa.Table, regular: np.ndarray, best: np.ndarray) -> pa.Table:
    """Sums over the links of each document of one block, given the counts of the block's pairs."""
    order = np.argsort(pairs["number"].to_numpy())
    total = np.concatenate((regular, pairs["total"].to_numpy()[order]))
    first = np.concatenate((np.arange(len(regular)), pairs["pair"].to_numpy()[order] >> 32))
    is_best = total == best[first]
    sums = []
    for packed in documents["links"]:
        numbers, times = np.frombuffer(packed.as_buffer(), "<u4").reshape(2, -1).astype(np.int64)
        sums.append((times @ is_best[numbers], times @ total[numbers]))
    kept_columns = documents.select(["id", *COUNTS, "groups"])
    n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
    return kept_columns.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


def align_vocabularies(frame: DataFrame, ranks_path: str, pieces_path: str, key: str = "doc_id", column: str = "text",
                       keep_groups: bool = True) -> DataFrame:
    """One row for each input row, comparing its tokens in two vocabularies.

    ``ranks_path`` is a file of byte-level ranks (the first vocabulary), ``pieces_path`` a
    sentencepiece model whose pieces begin words with a space (the second).  Both encode the
    text with a space before it; special tokens in it are plain text.

    Returns ``key``, the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups`` and ``n_links``, and
    ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of that without ``keep_groups``, which
    spares storing it.  A pair of ids counts the documents that link it.  ``n_best`` is how many
    links have the highest count of their first id, ``count_sum`` the sum of counts over links.

    A null or empty text has no tokens, and neither has one that the second vocabulary can't give
    back byte for byte: zeros and an empty ``groups``.  Repeated rows and null keys count like
    any others; other columns are left out.
    """
    spark = frame.sparkSession
    with open(pieces_path, "rb") as model:
        vocabularies = spark.sparkContext.broadcast((read_ranks(ranks_path), model.read()))
    rows = frame.select(F.col(key).alias("id"), F.col(column).cast("string").alias("text"))
    key_type = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    path = fresh_path(spark, "alignment")
    rows.mapInArrow(task_function(_align, vocabularies, f"{ranks_path} {pieces_path}", keep_groups),
                    f"block long, id {key_type}, {counts}, groups string, links binary, "
                    "pairs array<struct<pair: long, documents: long>>, regular array<long>").write.parquet(path)
    stored = spark.read.parquet(path)
    pairs = stored.where(F.col("pairs").isNotNull()).select("block", F.posexplode("pairs").alias("number", "item")).select(
        "block", "number", "item.*")
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("total"))
    # Both vectors have an entry for each id of the first vocabulary.
    regular = stored.where(F.col("regular").isNotNull()).select(F.posexplode("regular").alias("first", "n")).groupBy(
        "first").agg(F.sum("n").alias("n")).toPandas()
    highest = totals.groupBy(F.shiftright("pair", 32).cast("long").alias("first")).agg(F.max("total").alias("n")).toPandas()
    regular_totals = np.zeros(max(vocabularies.value[0].values()) + 1, np.int64)
    regular_totals[regular["first"].astype(int)] = regular["n"]
    best = regular_totals.copy()
    np.maximum.at(best, highest["first"].astype(int), highest["n"].astype(int))
    shared = spark.sparkContext.broadcast((regular_totals, best))
    documents = stored.where(F.col("links").isNotNull()).select("block", "id", *COUNTS, "groups", "links")
    known = pairs.join(totals, "pair").withColumnRenamed("block", "holder")
    counted = documents.groupBy("block").cogroup(known.groupBy("holder")).applyInArrow(
        lambda left, right: _count(left, right, *shared.value),
        f"id {key_type}, {counts}, groups string, n_best long, count_sum long")
    return counted.withColumnRenamed("id", key)
