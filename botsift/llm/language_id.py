"""Language identification with a small byte convolutional network.

A text is cut into windows of fixed length.  Bytes become learned vectors, filters
of several widths run over them, each filter keeps its largest response in the
window, and a softmax layer turns those into languages.  The windows of a text
vote with their log probabilities, weighted by the bytes they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift.llm.packed import task_function
from botsift.llm.text_hashing import text_chunks

WINDOW = 256
BYTE_SIZE = 8
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Bounds of the training sample: texts of each language, and windows of each text.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 300, 3
BATCH_WINDOWS = 256
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of WINDOW bytes, with each row's text and number of bytes.

    The last row of a text is filled up with zeros; an empty text has no row.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    before = np.concatenate(([0], np.cumsum(counts)))[:-1]
    rows = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    rows[np.arange(len(data)) + np.repeat(before * WINDOW - offsets[:-1], lengths)] = data
    held = np.minimum(lengths[owner] - (np.arange(len(owner)) - before[owner]) * WINDOW, WINDOW)
    return rows.reshape(-1, WINDOW), owner, held


class ByteNetwork:
    """The network; ``labels`` are the languages it can answer."""

    def __init__(self, labels: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        widest, filters = max(WIDTHS), FILTERS * len(WIDTHS)
        self.labels = labels
        self.used = np.repeat([[j < w for w in WIDTHS for _ in range(FILTERS)] for j in range(widest)], BYTE_SIZE, 0)
        self.weights = [rng.normal(0, 0.5, (256, BYTE_SIZE)), rng.normal(0, 0.3, (widest * BYTE_SIZE, filters)) * self.used,
                        np.zeros(filters), rng.normal(0, 0.1, (filters, len(labels))), np.zeros(len(labels))]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _pooled(self, rows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        table, filters, bias, *_ = self.weights
        widest = max(WIDTHS)
        vectors = table[rows].reshape(len(rows), WINDOW * BYTE_SIZE)
        span = np.lib.stride_tricks.sliding_window_view(vectors, widest * BYTE_SIZE, 1)[:, ::BYTE_SIZE]
        response = (span.reshape(-1, widest * BYTE_SIZE) @ filters).reshape(len(rows), -1, filters.shape[1])
        at = response.argmax(1) if places else None
        return response.max(1) + bias, at

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        found = []
        for first in range(0, len(rows), BATCH_WINDOWS):
            pooled, _ = self._pooled(rows[first:first + BATCH_WINDOWS])
            scores = np.maximum(pooled, 0) @ self.weights[3] + self.weights[4]
            scores -= scores.max(1, keepdims=True)
            found.append(scores - np.log(np.exp(scores).sum(1, keepdims=True)))
        return np.concatenate(found) if found else np.zeros((0, len(self.labels)), np.float32)

    def _gradients(self, rows: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
        table, filters, _, output, bias = self.weights
        pooled, at = self._pooled(rows, places=True)
        hidden = np.maximum(pooled, 0)
        scores = hidden @ output + bias
        error = np.exp(scores - scores.max(1, keepdims=True))
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(rows)), answers] -= 1
        error /= len(rows)
        back = (error @ output.T) * (pooled > 0)
        seen = rows[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
        vectors = table[seen].reshape(*at.shape, -1)
        to_table = np.zeros_like(table)
        np.add.at(to_table, seen.ravel(), (back[:, :, None] * filters.T).reshape(-1, BYTE_SIZE))
        return [to_table, np.einsum("nf,nfd->df", back, vectors) * self.used, back.sum(0), hidden.T @ error, error.sum(0)]

    def fit(self, rows: np.ndarray, answers: np.ndarray, epochs: int = 5, size: int = 64, seed: int = 4) -> None:
        """Adam steps over shuffled batches; every language weighs the same."""
        rng = np.random.default_rng(seed)
        members = [np.flatnonzero(answers == i) for i in range(len(self.labels))]
        each = max(len(m) for m in members)
        first, second, step = [0.0] * 5, [0.0] * 5, 0
        for epoch in range(epochs):
            order = rng.permutation(np.concatenate([np.resize(rng.permutation(m), each) for m in members]))
            rate = 0.01 * (1 - epoch / epochs)
            for at in range(0, len(order), size):
                own = order[at:at + size]
                step += 1
                for i, gradient in enumerate(self._gradients(rows[own], answers[own])):
                    first[i] = 0.9 * first[i] + 0.1 * gradient
                    second[i] = 0.99 * second[i] + 0.01 * gradient * gradient
                    change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
                    self.weights[i] = (self.weights[i] - rate * change).astype(np.float32)


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch, "text"):
            rows, owner, held = windows(data, offsets)
            starts = np.searchsorted(owner, np.arange(len(offsets)))
            chosen = np.unique(np.concatenate([np.linspace(a, b - 1, SAMPLE_WINDOWS).astype(int) for a, b in
                                               zip(starts[:-1], starts[1:]) if b > a] or [np.zeros(0, int)]))
            # The short end of a text is left out, unless it is all there is.
            chosen = chosen[(held[chosen] > WINDOW // 8) | (np.diff(starts)[owner[chosen]] == 1)]
            yield pa.RecordBatch.from_arrays([batch.column("label").take(pa.array(owner[chosen] + first)),
                                              pa.array([r.tobytes() for r in rows[chosen]], pa.binary())],
                                             names=["label", "bytes"])


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang") -> ByteNetwork | None:
    """Train on a sample of ``labelled``; None if no row has a text and a label.

    The sample is bounded: about SAMPLE_TEXTS texts of each language, picked by a
    hash of the text, and SAMPLE_WINDOWS windows spread over each.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).where(
        (F.length("text") > 0) & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return None
    scale = 1 << 30
    shares = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(scale, scale * SAMPLE_TEXTS // n))))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < shares[F.col("label")]).limit(
        2 * SAMPLE_TEXTS * len(counts))
    sample = picked.mapInArrow(_sample_windows, "label string, bytes binary").toPandas()
    sample = sample.sort_values(["label", "bytes"])
    names = sorted(set(sample["label"]))
    if not names:
        return None
    network = ByteNetwork(names)
    network.fit(np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW),
                np.searchsorted(names, sample["label"]))
    return network


def _predict(batches: Iterator[pa.RecordBatch], network) -> Iterator[pa.RecordBatch]:
    model: ByteNetwork = network.value
    for batch in batches:
        answers, scores = np.zeros(len(batch), np.int64), np.zeros(len(batch))
        for first, data, offsets in text_chunks(batch, "text"):
            rows, owner, held = windows(data, offsets)
            votes = np.zeros((len(offsets) - 1, len(model.labels)))
            np.add.at(votes, owner, model.log_probabilities(rows) * held[:, None])
            votes /= np.maximum(np.diff(offsets), 1)[:, None]
            votes = np.exp(votes - votes.max(1, keepdims=True))
            answers[first:first + len(votes)] = votes.argmax(1)
            scores[first:first + len(votes)] = votes.max(1) / votes.sum(1)
        kept = [batch.column(n) for n in batch.schema.names if n not in ("text", "has_letter")]
        letter = batch.column("has_letter")
        label = pa.array(model.labels, pa.string()).take(pa.array(answers))
        known = pa.compute.if_else(letter, label, UNKNOWN)
        yield pa.RecordBatch.from_arrays([*kept, known, pa.compute.if_else(letter, pa.array(scores), 0.0)],
                                         names=[*(n for n in batch.schema.names if n not in ("text", "has_letter")),
                                                "lang_pred", "score"])


def identify_languages(frame: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text, in place of the text.

    A null text, or one without any letter, is ``und`` with score 0, and so is every
    text if there is no network.  Other columns (but for older ones called
    lang_pred, score or has_letter) and repeated rows are kept.
    """
    kept = [c for c in frame.columns if c.lower() not in (text.lower(), "lang_pred", "score", "has_letter", "text")]
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return frame.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = frame.select(*kept, F.col(text).alias("text"), has_letter.alias("has_letter"))
    shared = frame.sparkSession.sparkContext.broadcast(network)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept]
    return rows.mapInArrow(task_function(_predict, shared), ", ".join([*fields, "lang_pred string", "score double"]))
