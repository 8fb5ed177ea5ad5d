"""Removing long passages that occur more than once in a corpus.

Every string of ``depth`` bytes names an anchor: the position of the smallest hash
among its short grams.  Equal strings have equal anchors, so a string whose anchor
gram occurs once in the corpus is unique, and most text ends there.  Strings
around an anchor are handled as one stretch of text.  Stretches that are equal are
repeats as a whole.  Only where stretches around one gram differ are their strings
sorted: digit by digit from the front, dropping groups of one, and only to
``depth`` bytes.  The groups left are exactly the repeated strings.  A gram with many
different stretches, such as a common line, is sorted by all tasks together: each
digit is a shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from botsift.llm.components import reliable
from botsift.llm.packed import Layout, destination, exchange, groups, shuffle_partitions, slices, task_function
from botsift.llm.text_hashing import BASE, BYTE_VALUES, mix, text_chunks

GRAM = 40
DIGIT = 40
SLICE_BYTES = 1 << 20
#: So many stretches are sorted at once in a task; a gram with more of them is sorted by all tasks.
SORTED_STRETCHES = 12_000
KEYED_STRETCHES = 1_000

#: state: 0 one stretch, 1 a stretch found more than once in its batch, 2 a repeat found already.
ANCHOR = Layout(gram="u8", stretch="u8", doc="i8", start="i8", strings="u2", state="u1")

_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class SubstringHashes:
    """Hashes of any substrings of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray):
        if len(_POWERS[0]) < len(data) + 1:
            size = max(len(data) + 1, SLICE_BYTES + 4096)
            for i, base in enumerate((BASE, _INVERSE)):
                _POWERS[i] = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, base, np.uint64))))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _POWERS[0][:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _POWERS[1][start])

    def all(self, length: int) -> np.ndarray:
        """Hashes of the substrings of one length, by start."""
        return mix((self.sums[length:] - self.sums[:-length]) * _POWERS[1][:len(self.sums) - length])


def anchors(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """(gram, stretch, text, first, count): strings first to first + count - 1 of a text share an anchor."""
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    total = len(data) - depth + 1
    if total <= 0:
        return none
    hashes = SubstringHashes(data)
    grams = hashes.all(GRAM)
    low = np.uint64((1 << 23) - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # leftmost of equal hashes
    width = depth - GRAM + 1
    padded = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(down[:total], up[width - 1:width - 1 + total]) & low).astype(np.int64)
    change = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    change[offsets[1:-1][offsets[1:-1] < total]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], total)
    text = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(last, offsets[text + 1] - depth + 1)
    inside = last > first
    first, last, text = first[inside], last[inside], text[inside]
    at = anchor[first]
    stretch = mix(hashes.of(first, last + depth - 1) + (at - first).astype(np.uint64) * BASE)
    return grams[at], stretch, text, first, last - first


def _find_anchors(batches: Iterator[pa.RecordBatch], depth: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, found = batch.column("doc").to_numpy(), []
        for row, data, offsets in text_chunks(batch, "text", SLICE_BYTES):
            # Long texts are read in slices that overlap, so that every string lies in one of them.
            for begin in range(0, len(data), SLICE_BYTES):
                end = min(len(data), begin + SLICE_BYTES + depth - 1)
                gram, stretch, text, first, count = anchors(
                    data[begin:end], np.clip(offsets - begin, 0, end - begin), depth)
                found.append((gram, stretch, docs[row + text], first + begin - offsets[text], count))
        if not found:
            continue
        gram, stretch, doc, start, strings = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(stretch)
        starts = groups(stretch[order])
        size = np.diff(np.append(starts, len(order)))
        again = order[starts[size > 1]]
        take = np.concatenate((np.arange(len(order)), again))
        state = np.zeros(len(take), np.uint8)
        state[order] = np.repeat(np.where(size > 1, 2, 0), size)
        state[len(order):] = 1
        by = np.where(state == 2, mix(doc[take].view(np.uint64)), gram[take])
        yield from ANCHOR.pack(destination(by, parts), gram=gram[take], stretch=stretch[take], doc=doc[take],
                               start=start[take], strings=strings[take], state=state)


_FOUND = "doc long, start long, strings int, gram long, wanted boolean, large boolean"


def _match_stretches(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Repeats that are certain (gram null), and stretches whose strings must be sorted."""
    rows = ANCHOR.unpack(batches)
    done = rows["state"] == 2
    certain = [np.flatnonzero(done)]
    open_rows = np.flatnonzero(~done)
    order = open_rows[np.lexsort((rows["stretch"][open_rows], rows["gram"][open_rows]))]
    gram, stretch = rows["gram"][order], rows["stretch"][order]
    texts, wanted, large = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, bool)
    if len(order):
        by_stretch = groups(stretch + gram * BASE)
        size = np.diff(np.append(by_stretch, len(order)))
        repeated = (size > 1) | np.logical_or.reduceat(rows["state"][order] == 1, by_stretch)
        in_repeat = np.repeat(repeated, size)
        certain.append(order[in_repeat & (rows["state"][order] == 0)])
        by_gram = groups(gram[by_stretch])
        kinds = np.diff(np.append(by_gram, len(by_stretch)))
        mixed = (kinds > 1) & ~np.logical_and.reduceat(repeated, by_gram)
        chosen = np.repeat(mixed, kinds)
        texts, wanted, large = order[by_stretch[chosen]], ~repeated[chosen], np.repeat(kinds > most, kinds)[chosen]
    sure = np.concatenate(certain)
    both = np.concatenate((sure, texts))
    grams = pa.array(rows["gram"][both].view(np.int64), mask=np.arange(len(both)) < len(sure))
    whole = pa.RecordBatch.from_arrays(
        [pa.array(rows["doc"][both]), pa.array(rows["start"][both]), pa.array(rows["strings"][both].astype(np.int32)),
         grams, *(pa.array(np.concatenate((np.zeros(len(sure), bool), x))) for x in (wanted, large))],
        names=["doc", "start", "strings", "gram", "wanted", "large"])
    for first in range(0, len(whole), 100_000):
        yield whole.slice(first, 100_000)


def _stretch_layout(depth: int) -> Layout:
    return Layout(gram="u8", doc="i8", start="i8", strings="u2", wanted="u1", text=f"V{2 * depth - GRAM}")


def _copy_stretches(batches: Iterator[pa.RecordBatch], depth: int, parts: int) -> Iterator[pa.RecordBatch]:
    layout = _stretch_layout(depth)
    size = layout.dtypes["text"].itemsize
    for batch in batches:
        for row, data, offsets in text_chunks(batch, "text", SLICE_BYTES):
            asked = batch.column("asked").slice(row, len(offsets) - 1)
            per_text = asked.value_lengths().to_numpy()
            fields = {n: v.to_numpy(zero_copy_only=False) for n, v in zip(
                ("start", "strings", "gram", "wanted"), asked.flatten().flatten())}
            docs = np.repeat(batch.column("doc").to_numpy()[row:row + len(per_text)], per_text)
            begin = fields["start"] + np.repeat(offsets[:-1], per_text)
            padded = np.concatenate((data, np.zeros(size, np.uint8)))
            text = np.lib.stride_tricks.sliding_window_view(padded, size)[begin].copy()
            text[np.arange(size) >= (fields["strings"] + depth - 1)[:, None]] = 0
            gram = fields["gram"].astype(np.int64).view(np.uint64)
            yield from layout.pack(destination(gram, parts), gram=gram, doc=docs, start=fields["start"],
                                   strings=fields["strings"], wanted=fields["wanted"],
                                   text=text.view(layout.dtypes["text"]).ravel())


def repeated_strings(texts: np.ndarray, counts: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, start) of the strings of ``depth`` bytes that occur more than once among rows of one group.

    Row i offers the strings that start at 0 to counts[i] - 1.  They are ordered by
    digits of DIGIT bytes from the front, and a string alone with its digits so far
    is dropped at once.
    """
    row = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes, key = SubstringHashes(texts.ravel()), group[row]
    for at in range(0, depth, DIGIT):
        begin = row * texts.shape[1] + start + at
        key = mix(key * BASE + hashes.of(begin, begin + min(DIGIT, depth - at)))
        order = np.argsort(key)
        starts = groups(key[order])
        size = np.diff(np.append(starts, len(order)))
        kept = order[np.repeat(size > 1, size)]
        row, start, key = row[kept], start[kept], key[kept]
    return row, start


def _sort_strings(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    layout = _stretch_layout(depth)
    rows = layout.unpack(batches)
    order = np.argsort(rows["gram"], kind="stable")
    ends = np.append(groups(rows["gram"][order])[1:], len(order))
    first = 0
    while first < len(order):
        last = ends[max(np.searchsorted(ends, first + SORTED_STRETCHES, side="right") - 1, np.searchsorted(ends, first, side="right"))]
        own = order[first:last]
        first = last
        row, start = repeated_strings(rows["text"][own].view(np.uint8).reshape(len(own), -1),
                                      rows["strings"][own].astype(np.int64), rows["gram"][own], depth)
        new = rows["wanted"][own[row]] == 1
        place = np.sort(row[new] * (1 << 16) + start[new])
        runs = np.flatnonzero(np.concatenate(([True], np.diff(place) != 1))) if len(place) else np.zeros(0, np.int64)
        row, start = own[place[runs] >> 16], place[runs] & 0xFFFF
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["doc"][row]), pa.array(rows["start"][row] + start),
             pa.array(np.diff(np.append(runs, len(place))).astype(np.int32))], names=["doc", "start", "strings"])


def _digit_keys(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Each string of the stretches, with a key for its first digit, its first two, and so on."""
    layout = _stretch_layout(depth)
    for packed in slices(batches, 1):
        rows = layout.unpack(iter([packed]))
        for first in range(0, len(rows["doc"]), KEYED_STRETCHES):
            own = {n: v[first:first + KEYED_STRETCHES] for n, v in rows.items()}
            texts, counts = own["text"].view(np.uint8).reshape(len(own["doc"]), -1), own["strings"].astype(np.int64)
            row = np.repeat(np.arange(len(texts)), counts)
            start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes, key, keys = SubstringHashes(texts.ravel()), own["gram"][row], []
            for at in range(0, depth, DIGIT):
                begin = row * texts.shape[1] + start + at
                key = mix(key * BASE + hashes.of(begin, begin + min(DIGIT, depth - at)))
                keys.append(pa.array(key.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own["doc"][row]), pa.array(own["start"][row] + start), pa.array(own["wanted"][row] == 1), *keys],
                names=["doc", "start", "wanted", *(f"key{i}" for i in range(len(keys)))])


def _sort_together(stretches: DataFrame, depth: int) -> DataFrame:
    """The repeated strings of large groups: a digit at a time, strings alone with their digits so far are dropped.

    Equal keys are counted where they lie before they meet, and the join can be split,
    so no task holds all strings that begin alike.
    """
    keys = [f"key{i}" for i in range(-(-depth // DIGIT))]
    strings = stretches.mapInArrow(task_function(_digit_keys, depth),
                                   ", ".join(["doc long, start long, wanted boolean", *(f"{k} long" for k in keys)]))
    for key in keys:
        again = strings.groupBy(key).count().where("count > 1").select(key)
        strings = reliable(strings.join(again, key, "left_semi").drop(key))
    return strings.where("wanted").select("doc", "start", F.lit(1).alias("strings"))


def _cut(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch, "text", SLICE_BYTES):
            count = len(offsets) - 1
            repeats = batch.column("repeats").slice(row, count)
            per_text = repeats.value_lengths().fill_null(0).to_numpy()
            begin, strings = (v.to_numpy() for v in repeats.flatten().flatten())
            begin = begin + np.repeat(offsets[:-1], per_text)
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, begin, 1)
            np.add.at(edges, begin + strings + depth - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone]
            before = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            cuts = offsets[:-1][np.diff(offsets) > 0]
            opens[cuts] = gone[cuts]
            closes = gone.copy()
            closes[:-1] &= ~gone[1:]
            closes[cuts[1:] - 1] = gone[cuts[1:] - 1]
            starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            text = np.searchsorted(offsets, starts, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - offsets[text]), pa.array(ends - starts)], ["start", "length"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, count), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), spans),
                 pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(before.astype(np.int64)), pa.py_buffer(kept)]
                                       ).cast(pa.binary())],
                names=["id", "n_bytes", "spans", "kept"])


def whole_characters(kept: Column) -> Column:
    """Bytes as text, without the parts of characters that a cut has left.

    Those become U+FFFD and are dropped; U+FFFD in the text itself is written otherwise meanwhile.
    """
    text = kept.cast("string")
    for old, new in (("\x01", "\x01a"), ("\ufffd", "\x01b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in (("\ufffd", ""), ("\x01b", "\ufffd"), ("\x01a", "\x01")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def remove_repeats(frame: DataFrame, depth: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``depth`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes on the input, all occurrences alike; strings never
    cross texts and may overlap, also within one text.  Returns a row for each row:
    ``key``, n_bytes, spans (start and length of each removed run) and kept (the other
    bytes; a cut may fall within a character).  Null texts are empty, and texts
    shorter than ``depth`` stay whole.  Repeated rows are texts of their own, so long
    ones are removed; keys may repeat or be null.  Strings are compared by 64-bit hashes.
    """
    parts = shuffle_partitions(frame.sparkSession)
    rows = frame.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    found = exchange(rows.select("doc", "text").mapInArrow(task_function(_find_anchors, depth, parts), ANCHOR.ddl), parts)
    found = reliable(found.mapInArrow(task_function(_match_stretches, SORTED_STRETCHES), _FOUND))

    def stretches(large: bool) -> DataFrame:
        asked = found.where(F.col("gram").isNotNull() & (F.col("large") == large)).groupBy("doc").agg(
            F.collect_list(F.struct("start", "strings", "gram", "wanted")).alias("asked"))
        return rows.join(asked, "doc").select("doc", "text", "asked").mapInArrow(
            task_function(_copy_stretches, depth, parts), _stretch_layout(depth).ddl)

    sorted_out = exchange(stretches(False), parts).mapInArrow(task_function(_sort_strings, depth), "doc long, start long, strings int")
    if not found.where("large").isEmpty():
        sorted_out = sorted_out.unionAll(_sort_together(stretches(True), depth))
    repeats = found.where("gram is null").select("doc", "start", "strings").unionAll(sorted_out).groupBy("doc").agg(
        F.collect_set(F.struct("start", "strings")).alias("repeats"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(repeats, "doc", "left").select("id", "text", "repeats").mapInArrow(
        task_function(_cut, depth), f"id {kind}, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
    ).withColumnRenamed("id", key)
