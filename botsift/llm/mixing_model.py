"""Scoring text with mixed bit predictors.

A token is written bit by bit, and for every bit several predictors look up how
often a 1 followed in their own context: the last 1, 2, 3 and 5 bytes of the token,
and its whole beginning.  Contexts of a few bytes are hashed into tables of fixed size.
Beginnings are as many as the vocabulary has: they are counted exactly, where tokens in
order lie next to those that begin alike, and each token carries its own counts.  The
predictions are added in the logistic domain with weights picked by how much the two
longest contexts have seen, and a last table corrects the result where it was
systematically wrong before.  Within a text, tokens seen earlier in it become likelier.

All contexts include the text's topic: one of a few clusters of texts with similar
letters, such as a language.  The choice of a topic is part of a text's probability.
The bit predictors look no further than topic and token, so a distinct token is scored
once for each topic, however often it occurs.  Learning is a sum over distinct tokens:
contexts are counted over all of them, and weights follow online, batch by batch,
each occurrence being predicted from all others.

The previous token comes in where a text is scored.  Tokens are dealt into groups by
their hashes, and it is counted over all learned texts which group follows which token.
A token's probability is that of its group after the previous token, times the share of
its group that the bit predictors give it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from botsift.llm.components import reliable
from botsift.llm.packed import Layout, destination, exchange, groups, shuffle_partitions, task_function
from botsift.llm.text_hashing import BASE, LOWER, mix, text_chunks, word_hashes

ORDERS = (1, 2, 3, 5)
SLOT_BITS = 20
#: Tokens above this share of all tokens are sent to every task.
SENT_SHARE = 2_000_000
TOKENS_PER_TABLE = 500_000
GATES, BUCKETS = 36, 33
BATCH_TOKENS, SCORED_TOKENS = 4_000, 5_000
CHUNK_BYTES = 4 << 20
HELD_TOKENS = 400_000
#: Share that tokens seen earlier in a text get in the end, and how many tokens it takes to half of that.
RECENT_SHARE, RECENT_TOKENS = 0.3, 60.0
TOPICS, PAIR_SLOTS = 8, 512
#: Groups of previous tokens and of the tokens after them, in each topic; these and TOPICS are powers of 2.
BEFORE, AFTER = 512, 256
#: The topics start from clusters of about so many texts.  Then all texts move them, in so many passes.
TOPIC_TEXTS, TOPIC_ROUNDS = 4_000, 1

SLOTS = Layout(slot="u4", zeros="f4", ones="f4")
TABLE_SIZE = len(ORDERS) << SLOT_BITS
#: Where the table of each predictor lies.
TABLES = [slice(i << SLOT_BITS, (i + 1) << SLOT_BITS) for i in range(len(ORDERS))]
_ODD = np.uint64(0xD6E8FEB86659FD93)


def letter_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text how often the pairs of adjacent bytes occur, hashed to PAIR_SLOTS and scaled to length 1."""
    lower = LOWER[data].astype(np.uint32)
    slot = (lower[:-1] * np.uint32(40503) + lower[1:] * np.uint32(9973)) >> np.uint32(3) & np.uint32(PAIR_SLOTS - 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:-1]
    pairs = np.bincount(text * PAIR_SLOTS + slot, minlength=(len(offsets) - 1) * PAIR_SLOTS).reshape(-1, PAIR_SLOTS)
    return pairs / np.maximum(1e-9, np.sqrt((pairs.astype(np.float64) ** 2).sum(1, keepdims=True)))


def find_topics(pairs: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Centres of clusters by direction; the first ones are texts far from each other."""
    centres = [pairs.mean(0)]
    for _ in range(TOPICS):
        near = np.max(pairs @ np.array(centres).T, axis=1)
        centres.append(pairs[np.argsort(near, kind="stable")[len(near) // 20]])
    found = np.array(centres[1:])
    for _ in range(rounds):
        own = (pairs @ found.T).argmax(1)
        for i in range(TOPICS):
            if (own == i).any():
                found[i] = pairs[own == i].mean(0)
        found /= np.maximum(1e-9, np.sqrt((found * found).sum(1, keepdims=True)))
    return found


#: How many bits two bytes share from the front, by their difference.
_SAME_BITS = np.array([8 - i.bit_length() for i in range(256)])


def shared_bits(tokens: list[bytes]) -> np.ndarray:
    """How many bits each token but the first shares with the one before; all differ and end with a space."""
    data = np.frombuffer(b"".join(tokens), np.uint8)
    starts = np.cumsum([0, *map(len, tokens)])[:-1]
    shared, left, depth = np.zeros(len(tokens) - 1, np.int64), np.arange(len(tokens) - 1), 0
    while len(left):
        change = data[starts[left] + depth] ^ data[starts[left + 1] + depth]
        shared[left] = depth * 8 + _SAME_BITS[change]
        left, depth = left[change == 0], depth + 1
    return shared


def count_beginnings(shared: np.ndarray, counts: np.ndarray, row: np.ndarray, topic: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, bits, count): from so many bits on, ``count`` occurrences begin like token row[index] in its topic.

    ``counts`` has a row for each token in order and a column for each topic.
    """
    before = np.concatenate(([-1], shared))
    tokens, asked = np.arange(len(counts)), np.arange(len(row))
    group, last, found = np.zeros(len(counts), np.int64), np.full(len(row), -1), []
    for bits in [0, *(np.unique(shared) + 1).tolist()]:
        starts = np.flatnonzero(before[tokens] < bits)
        size = np.diff(np.append(starts, len(tokens)))
        group[tokens] = np.repeat(np.arange(len(starts)), size)
        own = group[row[asked]]
        count = np.add.reduceat(counts[tokens], starts, axis=0)[own, topic[asked]]
        new = count != last[asked]
        found.append((asked[new], np.full(new.sum(), bits), count[new]))
        last[asked] = count
        tokens, asked = tokens[np.repeat(size > 1, size)], asked[size[own] > 1]
    index, bits, count = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(index, kind="stable")
    return index[order], bits[order], count[order]


class Bits:
    """The bits of a list of tokens, each ended by a space, and what is known of their contexts.

    ``beginnings`` has the results of ``count_beginnings`` for these tokens.
    """

    def __init__(self, tokens: list[bytes], topics: np.ndarray, beginnings: tuple[np.ndarray, ...] | None = None):
        self.values = np.frombuffer(b" ".join([*tokens, b""]), np.uint8)
        lengths = np.array([len(t) + 1 for t in tokens])
        starts = np.cumsum(lengths) - lengths
        self.starts, self.token = starts, np.repeat(np.arange(len(tokens)), lengths)
        place = np.arange(len(self.values)) - starts[self.token]
        recent, self.contexts = np.zeros(len(self.values), np.uint64), []
        topic = mix(topics.astype(np.uint64) + np.uint64(1))[self.token]
        for back in range(1, max(ORDERS) + 1):
            earlier = np.zeros(len(self.values), np.uint64)
            earlier[back:] = self.values[:-back]
            earlier[place < back] = 0
            recent = recent << np.uint64(8) | earlier
            if back in ORDERS:
                self.contexts.append(mix((recent << np.uint64(4) | np.uint64(back)) + topic))
        if beginnings:
            index, bits, count = beginnings
            final = np.append(index[1:] != index[:-1], True)
            until = np.where(final, 8 * lengths[index] + 1, np.append(bits[1:], 0))
            self.alike = np.repeat(count, until - bits)

    def beginning(self, k: int, bit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often a 0 and a 1 followed the beginning before bit ``k`` of all bytes."""
        at = np.arange(len(self.values)) * 8 + self.token + k
        same = self.alike[at + 1]
        other = self.alike[at] - same
        return np.where(bit, other, same).astype(np.float32), np.where(bit, same, other).astype(np.float32)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each of the 8 bits of all bytes: the bits before it, the bit, and its slots."""
        for k in range(8):
            node = (self.values >> np.uint8(8 - k) if k else np.zeros_like(self.values)).astype(np.uint64) | np.uint64(1 << k)
            slots, own = [], node * _ODD
            for context in self.contexts:
                slots.append((((context + own) * BASE) >> np.uint64(64 - SLOT_BITS)).view(np.int64))
            yield node.view(np.int64), (self.values >> np.uint8(7 - k)) & 1, slots


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Mixer:
    """Weights for each gate, and the table of corrections."""

    def __init__(self) -> None:
        self.weights = np.full((GATES, len(ORDERS) + 1), 0.3, np.float32)
        self.change = np.full(self.weights.shape, 1e-4, np.float32)
        self.seen = np.zeros(GATES)
        self.corrections = np.zeros((256 * BUCKETS, 2))

    @staticmethod
    def prediction(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """The logistic prediction from counts; a single occurrence counts half."""
        return np.log((ones + np.float32(0.02)) / (zeros + np.float32(0.02))) * np.minimum(1, (ones + zeros) * np.float32(0.5))

    @staticmethod
    def level(seen: np.ndarray) -> np.ndarray:
        """Half the base-2 logarithm of 1 + ``seen``, from 0 to 5."""
        exponent = ((seen + np.float32(1)).view(np.int32) >> 23) - 127
        return np.minimum(exponent >> 1, 5)

    def mixed(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        total = sum(x * np.take(w, gate) for x, w in zip(inputs, np.ascontiguousarray(self.weights.T)))
        return np.clip(total, -14, 14)

    def learn(self, table: np.ndarray, tokens: list[bytes], topics: np.ndarray, counts: np.ndarray,
              beginnings: tuple[np.ndarray, ...], rate: float = 0.02) -> None:
        """One online step for each of the 8 bits of a batch, weighted by occurrences."""
        bits = Bits(tokens, topics, beginnings)
        weight = counts[bits.token].astype(np.float64)
        for k, (node, bit, slots) in enumerate(bits.steps()):
            inputs, seen, one = [], [], bit.astype(np.float32)
            found = [np.take(table[own].view(np.uint64).ravel(), slot).view(np.float32).reshape(-1, 2).T
                     for slot, own in zip(slots, TABLES)]
            for zeros, ones in [*found, bits.beginning(k, bit)]:
                # One occurrence of the token is taken out of what it is predicted from.
                zeros, ones = np.maximum(zeros - (1 - one), 0), np.maximum(ones - one, 0)
                inputs.append(self.prediction(zeros, ones))
                seen.append(ones + zeros)
            gate = self.level(seen[-1]) * 6 + self.level(seen[-2])
            mixed = self.mixed(inputs, gate)
            error = (bit - _squash(mixed)) * weight
            total = np.bincount(gate, weight, GATES)
            step = np.stack([np.bincount(gate, error * x, GATES) for x in inputs], 1) / np.maximum(total, 1)[:, None]
            self.change += (step * step).astype(np.float32)
            self.weights += (rate * step / np.sqrt(self.change)).astype(np.float32)
            self.seen += total
            place = node * BUCKETS + np.rint(mixed + 16).astype(np.int64)
            self.corrections[:, 0] += np.bincount(place, weight * (1 - bit), 256 * BUCKETS)
            self.corrections[:, 1] += np.bincount(place, weight * bit, 256 * BUCKETS)

    @classmethod
    def ready(cls, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predictions and levels of all slots, for scoring many tokens."""
        return cls.prediction(table[:, 0], table[:, 1]).astype(np.float16), cls.level(table.sum(1)).astype(np.uint8)

    def scores(self, ready: tuple[np.ndarray, np.ndarray], tokens: list[bytes], topics: np.ndarray,
               beginnings: tuple[np.ndarray, ...]) -> np.ndarray:
        """The log10 probability of each token with its end."""
        predictions, levels = ready
        bits = Bits(tokens, topics, beginnings)
        expected = np.tile(_squash(np.arange(BUCKETS) - 16.0), 256)
        corrected = (self.corrections[:, 1] + 50 * expected) / (self.corrections.sum(1) + 50)
        total = np.zeros(len(bits.values))
        for k, (node, bit, slots) in enumerate(bits.steps()):
            zeros, ones = bits.beginning(k, bit)
            inputs = [*(np.take(predictions[own], slot) for slot, own in zip(slots, TABLES)), self.prediction(zeros, ones)]
            gate = self.level(ones + zeros) * 6 + np.take(levels[TABLES[-1]], slots[-1])
            mixed = self.mixed(inputs, gate)
            low = np.floor(mixed).astype(np.int64)
            place, part = node * BUCKETS + low + 16, mixed - low
            chance = 0.5 * _squash(mixed) + 0.5 * (corrected[place] * (1 - part) + corrected[place + 1] * part)
            total += np.log(np.where(bit == 1, chance, 1 - chance))
        return np.add.reduceat(total, bits.starts) / math.log(10)


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
            pairs = letter_pairs(data, offsets).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in pairs], pa.binary())], names=["pairs"])


def _sum_pairs(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The letter pairs of a task's texts, summed up by topic in whole millionths, so that any order gives one result."""
    sums = np.zeros((TOPICS, PAIR_SLOTS), np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
            if len(data) > 1:
                pairs = letter_pairs(data, offsets)
                own = (pairs @ centres.T).argmax(1)
                for topic in np.unique(own):
                    sums[topic] += np.rint(1e6 * pairs[own == topic]).astype(np.int64).sum(0)
    place = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "sum"])


def fit_topics(texts: DataFrame) -> np.ndarray:
    """Centres of the topics of all ``texts``; a bounded sample of different texts gives their starting points."""
    share = max(1, texts.count() // TOPIC_TEXTS)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct().limit(2 * TOPIC_TEXTS).mapInArrow(
        _pair_batches, "pairs binary").toArrow()["pairs"].to_pylist()
    if not sample:
        return np.zeros((TOPICS, PAIR_SLOTS))
    centres = find_topics(np.frombuffer(b"".join(sorted(sample)), np.float32).reshape(-1, PAIR_SLOTS))
    for _ in range(TOPIC_ROUNDS):
        found = texts.mapInArrow(task_function(_sum_pairs, centres), "place long, sum long").groupBy("place").agg(
            F.sum("sum").alias("sum")).toArrow()
        sums = np.zeros(TOPICS * PAIR_SLOTS)
        sums[found["place"].to_numpy()] = found["sum"].to_numpy()
        sums = sums.reshape(TOPICS, PAIR_SLOTS)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 0, sums / np.maximum(1.0, length), centres)  # a topic without texts stays
    return centres


def _topics_of(centres: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (letter_pairs(data, offsets) @ centres.T).argmax(1) if len(data) > 1 else np.zeros(len(offsets) - 1, np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Tokens by topic with their occurrences outside held-out texts, summed up within the task."""
    found: list[Counter[bytes]] = [Counter() for _ in range(TOPICS)]

    def flush() -> Iterator[pa.RecordBatch]:
        for topic, counts in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(np.full(len(counts), topic, np.int32)),
                 pa.array(list(counts.values()), pa.int64())], names=["token", "topic", "count"])
            counts.clear()

    for batch in batches:
        held_out = batch.column("held_out").to_pylist()
        for row, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
            lower = LOWER[data].tobytes()
            for i, topic in enumerate(_topics_of(centres, data, offsets).tolist()):
                tokens = lower[offsets[i]:offsets[i + 1]].split()
                tokens.append(b"")
                if held_out[row + i]:
                    for token in tokens:
                        found[topic].setdefault(token, 0)
                else:
                    found[topic].update(tokens)
            if sum(map(len, found)) > HELD_TOKENS:
                yield from flush()
    yield from flush()


def _in_order(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The tokens of a partition in order, each ended by a space, with their topics and counts by topic."""
    tokens, topics, counts = [], [np.zeros(0, np.int64)], [np.zeros((0, TOPICS), np.int64)]
    for batch in batches:
        tokens += [t + b" " for t in batch.column("token").to_pylist()]
        topics.append(batch.column("topics").to_numpy())
        counts.append(np.stack([batch.column(f"n{i}").to_numpy() for i in range(TOPICS)], 1))
    order = sorted(range(len(tokens)), key=tokens.__getitem__)
    return [tokens[i] for i in order], np.concatenate(topics)[order], np.concatenate(counts)[order]


def _by_bits(bits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of a number of shared bits and the counts of all tokens with it."""
    found, place = np.unique(bits, return_inverse=True)
    sums = np.zeros((len(found), counts.shape[1]), np.int64)
    np.add.at(sums, place, counts)
    return np.column_stack((found, sums))


def _find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last token of a partition, and how much its tokens share with each."""
    tokens, _, counts = _in_order(batches)
    if tokens:
        shared = shared_bits(tokens)
        with_first = np.minimum.accumulate(np.concatenate(([8 * len(tokens[0])], shared)))
        with_last = np.minimum.accumulate(np.concatenate(([8 * len(tokens[-1])], shared[::-1])))[::-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], pa.binary()) for x in (tokens[0], tokens[-1], _by_bits(with_first, counts).tobytes(),
                                                  _by_bits(with_last, counts).tobytes())],
            names=["first", "last", "with_first", "with_last"])


def _outside(edges: list[tuple[bytes, bytes, np.ndarray]]) -> list[np.ndarray]:
    """For each partition what all partitions listed before it share with its near edge.

    An edge is (near token, far token, counts by the bits shared with the far token).
    """
    held, found = np.zeros((0, TOPICS + 1), np.int64), []
    for i, (near, _, _) in enumerate(edges):
        if i:
            before, far, own = edges[i - 1]
            both = []
            for token, rows in ((before, held), (far, own)):
                most = shared_bits([token, near])[0] if token != near else 8 * len(near)
                both.append(np.column_stack((np.minimum(rows[:, 0], most), rows[:, 1:])))
            both = np.concatenate(both)
            held = _by_bits(both[:, 0], both[:, 1:])
        found.append(held)
    return found


def _kept_for_now(frame: DataFrame) -> DataFrame:
    """The rows of a frame, computed once and kept on the executors' disks until ``unpersist``."""
    frame.persist(StorageLevel.DISK_ONLY).count()
    return frame


_TOKENS = "token binary, topic int, own long, count long, bits array<int>, alike array<long>"


def _add_beginnings(batches: Iterator[pa.RecordBatch], outside) -> Iterator[pa.RecordBatch]:
    """A row for each topic of a token, with the counts of its beginnings in all partitions."""
    tokens, topics, counts = _in_order(batches)
    if not tokens:
        return
    left, right = outside.value[tokens[0]]
    shared = np.concatenate((left[:, 0], shared_bits(tokens), right[::-1, 0]))
    row, topic = np.nonzero(topics[:, None] >> np.arange(TOPICS) & 1)
    index, bits, alike = count_beginnings(
        shared, np.concatenate((left[:, 1:], counts, right[::-1, 1:])), row + len(left), topic)
    bounds = np.searchsorted(index, np.arange(len(row) + 1))
    total = counts.sum(1)
    for first in range(0, len(row), SCORED_TOKENS):
        own = slice(first, first + SCORED_TOKENS)
        ends = bounds[first:first + SCORED_TOKENS + 1]
        lists = [pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), pa.array(x[ends[0]:ends[-1]]))
                 for x in (bits.astype(np.int32), alike)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([tokens[i][:-1] for i in row[own]], pa.binary()), pa.array(topic[own].astype(np.int32)),
             pa.array(counts[row[own], topic[own]]), pa.array(total[row[own]]), *lists],
            names=["token", "topic", "own", "count", "bits", "alike"])


def with_beginnings(vocabulary: DataFrame) -> DataFrame:
    """Tokens by topic with the counts of their beginnings, from a vocabulary dealt out in order.

    Tokens that begin alike are neighbours, so a partition counts its own.  Only those that
    begin like its first or last token can lie elsewhere, and their counts are sent to it.
    The result stays on disk until ``unpersist``.
    """
    edges = sorted(vocabulary.mapInArrow(_find_edges, "first binary, last binary, with_first binary, with_last binary").collect())
    rows = lambda x: np.frombuffer(x, np.int64).reshape(-1, TOPICS + 1)
    left = _outside([(bytes(e["first"]), bytes(e["last"]), rows(e["with_last"])) for e in edges])
    right = _outside([(bytes(e["last"]), bytes(e["first"]), rows(e["with_first"])) for e in reversed(edges)])[::-1]
    outside = vocabulary.sparkSession.sparkContext.broadcast({bytes(e["first"]): x for e, *x in zip(edges, left, right)})
    return _kept_for_now(vocabulary.mapInArrow(task_function(_add_beginnings, outside), _TOKENS))


def _tokens(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """(tokens, topics, occurrences in the topic, all occurrences, beginnings) for ``size`` rows at a time."""
    for first in range(0, len(batch), size):
        own = batch.slice(first, size)
        beginnings = None
        if "bits" in batch.schema.names:
            per_token = own.column("bits").value_lengths().to_numpy()
            beginnings = (np.repeat(np.arange(len(own)), per_token),
                          *(own.column(n).flatten().to_numpy().astype(np.int64) for n in ("bits", "alike")))
        yield own.column("token").to_pylist(), *(own.column(n).to_numpy() for n in ("topic", "own", "count")), beginnings


def _count_contexts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    table = np.zeros((TABLE_SIZE, 2))
    for batch in batches:
        for tokens, topics, counts, _, _ in _tokens(batch, SCORED_TOKENS):
            bits = Bits(tokens, topics)
            weight = counts[bits.token].astype(np.float64)
            for _, bit, slots in bits.steps():
                for slot, own in zip(slots, TABLES):
                    np.add.at(table[own].ravel(), slot * 2 + bit, weight)
    used = np.flatnonzero(table.any(1))
    yield from SLOTS.pack((used % parts).astype(np.int32), slot=used, zeros=table[used, 0], ones=table[used, 1])


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = SLOTS.unpack(batches)
    slots, place = np.unique(rows["slot"], return_inverse=True)
    yield from SLOTS.pack(np.zeros(len(slots), np.int32), slot=slots, zeros=np.bincount(place, rows["zeros"], len(slots)),
                          ones=np.bincount(place, rows["ones"], len(slots)))


def _fit(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    mixer = Mixer()
    for batch in batches:
        for tokens, topics, counts, _, beginnings in _tokens(batch, BATCH_TOKENS):
            mixer.learn(table.value, tokens, topics, counts, beginnings)
    yield pa.RecordBatch.from_arrays(
        [pa.array([x.astype(np.float64).tobytes()], pa.binary()) for x in (mixer.weights, mixer.seen, mixer.corrections)],
        names=["weights", "seen", "corrections"])


def fit_mixture(vocabulary: DataFrame, distinct: int) -> tuple[np.ndarray, Mixer]:
    """Context counts and mixing weights from tokens with their counts.

    Each task counts about TOKENS_PER_TABLE distinct tokens, and tables are summed slot
    by slot.  Weights are learned by each task from its own tokens and averaged, gate by
    gate, by the occurrences behind them.  What reaches the driver has a fixed size.
    """
    spark, parts = vocabulary.sparkSession, shuffle_partitions(vocabulary.sparkSession)
    learned, tables = vocabulary.where("own > 0"), max(1, -(-distinct // TOKENS_PER_TABLE))
    counted = exchange(learned.drop("bits", "alike").coalesce(tables).mapInArrow(
        task_function(_count_contexts, parts), SLOTS.ddl), parts)
    found = SLOTS.unpack(iter(counted.mapInArrow(_sum_contexts, SLOTS.ddl).toArrow().to_batches()))
    table = np.zeros((TABLE_SIZE, 2), np.float32)
    table[found["slot"], 0], table[found["slot"], 1] = found["zeros"], found["ones"]
    shared = spark.sparkContext.broadcast(table)
    mixer = Mixer()
    # Weights follow batch by batch, so tokens that begin alike are spread out first.
    fits = learned.repartition(tables).mapInArrow(task_function(_fit, shared), "weights binary, seen binary, corrections binary").collect()
    seen = [np.frombuffer(f["seen"]) for f in fits]
    if fits:
        weights = sum(np.frombuffer(f["weights"]).reshape(mixer.weights.shape) * (s + 1e-9)[:, None] for f, s in zip(fits, seen))
        mixer.weights = (weights / (sum(seen) + 1e-9 * len(fits))[:, None]).astype(np.float32)
        mixer.corrections = sum(np.frombuffer(f["corrections"]).reshape(mixer.corrections.shape) for f in fits)
    shared.destroy()
    return table, mixer


def in_topic(tokens: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """The hash of a token as it occurs in a topic, which its last bits name."""
    topics = topics.astype(np.uint64)
    return mix(tokens + (topics + np.uint64(1)) * BASE) & ~np.uint64(TOPICS - 1) | topics


def _in_text_order(data: np.ndarray, offsets: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, text, pair) for all tokens of some texts, each text with its end.

    ``pair`` is the place of the previous token's group and the token's own in a table of
    BEFORE rows.  An end is taken to come before a text's first token.
    """
    texts = len(offsets) - 1
    words, owner = word_hashes(data, offsets)
    words, owner = np.append(words, np.zeros(texts, np.uint64)), np.append(owner, np.arange(texts))
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    words = in_topic(words[order], _topics_of(centres, data, offsets)[owner]).view(np.int64)
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    before = np.roll(words, 1)
    before[bounds[:-1]] = words[bounds[1:] - 1]
    width = AFTER * TOPICS
    return words, owner, (before // width & (BEFORE - 1)) * width + (words & (width - 1))


FOLLOWERS = Layout(counts="u4")


def _count_followers(batches: Iterator[pa.RecordBatch], centres: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    size = BEFORE * AFTER * TOPICS
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
            counts += np.bincount(_in_text_order(data, offsets, centres)[2], minlength=size)
    yield from FOLLOWERS.pack(np.arange(size) * parts // size, counts=counts)


def _sum_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = [], 0
    for batch in batches:
        part = batch.column("part")[:1]
        total = total + sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.float64) for c in batch.column("counts"))
    if len(part):
        yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())], names=["part", "counts"])


def count_followers(texts: DataFrame, centres: np.ndarray) -> np.ndarray:
    """How often tokens of each group and topic (last two axes) follow tokens of each group, over all ``texts``.

    Each core sums up its share of the texts, as every task sends a whole table.
    """
    spark = texts.sparkSession
    parts = min(shuffle_partitions(spark), BEFORE)
    counted = texts.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        task_function(_count_followers, centres, parts), FOLLOWERS.ddl)
    found = sorted(exchange(counted, parts).mapInArrow(_sum_followers, FOLLOWERS.ddl).collect())
    counts = np.frombuffer(b"".join(row["counts"] for row in found)) if found else np.zeros(BEFORE * AFTER * TOPICS)
    return counts.reshape(BEFORE, AFTER, TOPICS)


def group_shares(scored: DataFrame) -> np.ndarray:
    """The probability of each group of tokens in each topic by the bit predictors; unknown tokens fall evenly into all."""
    shares = np.zeros(AFTER * TOPICS)
    for slot, share in scored.where("own > 0").groupBy(F.col("token").bitwiseAND(AFTER * TOPICS - 1)).agg(
            F.sum(F.pow(F.lit(10.0), "score"))).collect():
        shares[slot] = share
    shares = shares.reshape(AFTER, TOPICS)
    shares = shares + np.maximum(1e-6, 1 - shares.sum(0)) / AFTER
    return shares / shares.sum(0)


def follower_factors(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How many times likelier the previous token makes a token, for the places of ``_in_text_order``.

    The groups that followed a token are mixed with the ``shares`` they have anyway.  How much the
    counts weigh is picked for all tokens seen about as often, each occurrence being predicted from
    all others; where they don't help, the factor is 1.
    """
    seen = counts.sum(1, keepdims=True)
    level = np.log2(seen + 1).astype(np.int64)
    best, weight = np.full(level.max() + 1, -np.inf), np.zeros(level.max() + 1)
    for prior in (1e15, *4.0 ** np.arange(13)):
        others = (np.maximum(counts - 1, 0) / shares + prior) / (np.maximum(seen - 1, 0) + prior)
        gain = np.bincount(level.ravel(), (counts * np.log(others)).sum(1).ravel(), len(best))
        weight[gain > best] = prior
        best = np.maximum(gain, best)
    prior = weight[level]
    return ((counts / shares + prior) / (seen + prior)).astype(np.float32).ravel()


def _score_tokens(batches: Iterator[pa.RecordBatch], ready, mixer) -> Iterator[pa.RecordBatch]:
    predictions, levels = ready.value
    predictions = predictions.astype(np.float32)
    for batch in batches:
        for tokens, topics, counts, total, beginnings in _tokens(batch, SCORED_TOKENS):
            data = b"".join(tokens)
            offsets = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
            hashes, owner = word_hashes(np.frombuffer(data, np.uint8), offsets)
            own = np.zeros(len(tokens), np.uint64)  # the end of a text is the empty token, 0
            own[owner] = hashes
            yield pa.RecordBatch.from_arrays(
                [pa.array(in_topic(own, topics).view(np.int64)), pa.array(counts), pa.array(total),
                 pa.array(mixer.value.scores((predictions, levels), tokens, topics, beginnings))], names=["token", "own", "count", "score"])


def _base(counts: np.ndarray, total: int, distinct: int) -> np.ndarray:
    return np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))


_TEXT_SUMS = ("n_tokens long, n_known long, base_score double, score double, tokens array<long>, fresh array<float>, "
              "recent array<float>")


def _score_texts(batches: Iterator[pa.RecordBatch], often, centres: np.ndarray, total: int, distinct: int) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent tokens of each text, and a list of its other tokens.

    A token's probability is what the text so far gives it, plus the model's after the
    previous token times the share left to the model.  Other tokens keep both numbers until they meet the model's.
    """
    known, counts, scores, factors = often.value
    base, chance = _base(counts, total, distinct), 10.0 ** scores
    for batch in batches:
        for row, data, offsets in text_chunks(batch, "text", CHUNK_BYTES):
            texts = len(offsets) - 1
            words, owner, pair = _in_text_order(data, offsets, centres)
            place = np.arange(len(words)) - np.searchsorted(owner, np.arange(texts))[owner]
            key = mix(words.view(np.uint64) + owner.astype(np.uint64) * BASE)
            order = np.argsort(key, kind="stable")
            starts = groups(key[order])
            size = np.diff(np.append(starts, len(order)))
            earlier = np.empty(len(order), np.int64)
            earlier[order] = np.arange(len(order)) - np.repeat(starts, size)
            share = RECENT_SHARE * place / (place + RECENT_TOKENS)
            recent = share * earlier / np.maximum(place, 1)
            first = order[starts]
            by_word = np.argsort(words[first])  # a search in order stays in the cache
            found = np.empty(len(first), np.int64)
            found[by_word] = np.minimum(np.searchsorted(known, words[first][by_word]), max(len(known) - 1, 0))
            at = np.empty(len(words), np.int64)
            at[order] = np.repeat(found, size)
            is_often = known[at] == words if len(known) else np.zeros(len(words), bool)
            model = np.where(is_often, chance[at] if len(known) else 0.0, 0.0)
            fresh = (1 - share) * factors[pair]
            score = np.log10(np.where(is_often, fresh * model + recent, 1.0))
            rest = ~is_often
            bounds = pa.array(np.searchsorted(owner[rest], np.arange(texts + 1)).astype(np.int32))
            kept = batch.slice(row, texts)
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(n) for n in batch.schema.names if n != "text"),
                 pa.array(np.bincount(owner, minlength=texts)),
                 pa.array(np.bincount(owner, is_often & (counts[at] > 0) if len(known) else np.zeros(len(owner)), texts).astype(np.int64)),
                 pa.array(np.bincount(owner, np.where(is_often, base[at], 0.0) if len(known) else np.zeros(len(owner)), texts)),
                 pa.array(np.bincount(owner, score, texts) - math.log10(TOPICS)),
                 *(pa.ListArray.from_arrays(bounds, pa.array(x))
                   for x in (words[rest], fresh[rest].astype(np.float32), recent[rest].astype(np.float32)))],
                names=[*(n for n in batch.schema.names if n != "text"), "n_tokens", "n_known", "base_score", "score",
                       "tokens", "fresh", "recent"])


#: Tokens of texts with the model's share and what the text so far adds; the vocabulary (``text`` -1) with count and score.
RARE = Layout(token="i8", text="i8", first="f4", second="f4")
SUMS = Layout(text="i8", known="i8", base="f8", score="f8")


def _send_tokens(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, fresh, recent = (batch.column(n).flatten().to_numpy() for n in ("tokens", "fresh", "recent"))
        text = np.repeat(batch.column("row").to_numpy(), batch.column("tokens").value_lengths().to_numpy())
        yield from RARE.pack(destination(tokens.view(np.uint64), parts), token=tokens, text=text, first=fresh, second=recent)


def _send_vocabulary(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("token").to_numpy()
        yield from RARE.pack(destination(tokens.view(np.uint64), parts), token=tokens, text=np.full(len(tokens), -1),
                             first=batch.column("count").to_numpy(), second=batch.column("score").to_numpy())


def _match_tokens(batches: Iterator[pa.RecordBatch], total: int, distinct: int, parts: int) -> Iterator[pa.RecordBatch]:
    rows = RARE.unpack(batches)
    listed = np.flatnonzero(rows["text"] < 0)
    asked = np.flatnonzero(rows["text"] >= 0)
    if not len(asked):
        return
    listed = listed[np.argsort(rows["token"][listed])]
    at = listed[np.searchsorted(rows["token"][listed], rows["token"][asked])]
    first, second = rows["first"].astype(np.float64), rows["second"].astype(np.float64)
    count, score = first[at], np.log10(first[asked] * 10.0 ** second[at] + second[asked])
    text, place = np.unique(rows["text"][asked], return_inverse=True)
    total_of = lambda x: np.bincount(place, x, len(text))
    yield from SUMS.pack(destination(mix(text.view(np.uint64)), parts), text=text, known=total_of(count > 0),
                         base=total_of(_base(count, total, distinct)), score=total_of(score))


def _sum_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = SUMS.unpack(batches)
    text, place = np.unique(rows["text"], return_inverse=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array(text), pa.array(np.bincount(place, rows["known"], len(text)).astype(np.int64)),
         *(pa.array(np.bincount(place, rows[n], len(text))) for n in ("base", "score"))], names=["row", "known", "base", "rest"])


def score_vocabulary(texts: DataFrame, centres: np.ndarray) -> tuple[DataFrame, int, int]:
    """Each token of ``texts`` by topic with its counts and score; how many tokens were learned, and how many distinct ones.

    What the scores are made from is freed here.
    """
    spark, parts = texts.sparkSession, shuffle_partitions(texts.sparkSession)
    counted = texts.mapInArrow(task_function(_count_tokens, centres), "token binary, topic int, count long")
    in_topics = [F.sum(F.when(F.col("topic") == i, F.col("count")).otherwise(0)).alias(f"n{i}") for i in range(TOPICS)]
    vocabulary = _kept_for_now(counted.groupBy("token").agg(F.bit_or(F.expr("shiftleft(1, topic)")).alias("topics"), *in_topics)
                               .repartitionByRange(parts, F.expr("concat(token, X'20')")))
    count = sum((F.col(f"n{i}") for i in range(1, TOPICS)), F.col("n0"))
    total, distinct = (x or 0 for x in vocabulary.agg(F.sum(count), F.count_if(count > 0)).first())
    tokens = with_beginnings(vocabulary)
    vocabulary.unpersist()
    table, mixer = fit_mixture(tokens, distinct)
    shared = [spark.sparkContext.broadcast(x) for x in (Mixer.ready(table), mixer)]
    scored = reliable(tokens.mapInArrow(task_function(_score_tokens, *shared), "token long, own long, count long, score double"))
    tokens.unpersist()
    return scored, total, distinct


def score_texts(frame: DataFrame, text: str = "text", held_out: str = "held_out") -> DataFrame:
    """The log10 probability of each whole text under a model learned from the rows not ``held_out``.

    Tokens are runs of anything but spaces and control characters 9 to 13, with A-Z in
    lower case, and one end for each text.  Adds n_tokens, n_known (tokens that occur in
    learned texts), train_tokens (all tokens of those), base_score (tokens by their smoothed
    frequency alone), score and bits_per_byte in place of the text.  Null texts are empty, a
    null ``held_out`` means false, and repeated rows are scored alike.  Columns named like an
    added one, in any case, are replaced.  With nothing to
    learn from, base_score is 0 and all predictors start even.
    """
    spark, parts = frame.sparkSession, shuffle_partitions(frame.sparkSession)
    added = {"n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte", "row", "n_bytes", "tokens", "fresh", "recent"}
    kept = [c for c in frame.columns if c.lower() not in added | {text.lower(), held_out.lower()}]
    rows = frame.select(*kept, F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    learned = rows.where(~F.col("held_out")).select("text")
    centres = fit_topics(learned)
    scored, total, distinct = score_vocabulary(rows.select("text", "held_out"), centres)
    often = scored.where(F.col("own") * SENT_SHARE > total).toArrow().sort_by("token")
    factors = follower_factors(count_followers(learned, centres), group_shares(scored))
    sent = spark.sparkContext.broadcast((*(often[n].to_numpy() for n in ("token", "count", "score")), factors))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    numbered = rows.select(*kept, "held_out", F.monotonically_increasing_id().alias("row"), F.octet_length("text").alias("n_bytes"), "text")
    texts = reliable(numbered.mapInArrow(task_function(_score_texts, sent, centres, total, distinct),
                                         f"{fields}, row long, n_bytes int, {_TEXT_SUMS}"))
    others = texts.select("row", "tokens", "fresh", "recent").mapInArrow(task_function(_send_tokens, parts), RARE.ddl).unionAll(
        scored.mapInArrow(task_function(_send_vocabulary, parts), RARE.ddl))
    sums = exchange(exchange(others, parts).mapInArrow(task_function(_match_tokens, total, distinct, parts), SUMS.ddl), parts)
    rest = sums.mapInArrow(_sum_texts, "row long, known long, base double, rest double")
    score = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return texts.join(rest, "row", "left").select(
        *kept, "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
