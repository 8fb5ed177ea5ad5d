"""Toxicity of texts with a small bidirectional gated recurrent network.

Each word enters as what labelled texts say about it (its word input) and about the
characters it begins with (its character inputs): the log odds that a text holding them is
toxic.  Two gated recurrent layers read a window of words, one from each end; attention
weighs their states and gives the window a score.  Windows overlap by half and cover the
whole text.  A last logistic unit turns the highest window score, their mean and the text's
length into a probability.

The network learns from texts that only carry one label for all their windows.  It is
therefore taught with the windows that now score highest: in a toxic text they should, in
any other they shouldn't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from botsift.llm.packed import task_function
from botsift.llm.periodic_runs import word_bounds
from botsift.llm.text_hashing import BASE, WORD_VALUES, mix, text_chunks

#: Words of a window; the next one begins half a window later.
WINDOW = 32
#: Beginnings of a word, in bytes, that are character inputs.
BEGINNINGS = (2, 4, 6, 7, 8, 10)
INPUTS = len(BEGINNINGS) + 1
UNITS = 8
TABLE_BITS = 20
#: Bound of the training sample: texts of each label, and characters of each text.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1000, 50_000
#: Parts of the sample whose inputs come from the other parts, and steps of 64 windows.
FOLDS, STEPS = 5, 400


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word the table entries of its beginnings and, last, of the whole word."""
    if not len(starts):
        return np.zeros((0, INPUTS), np.int32)
    position = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, BASE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(WORD_VALUES[data] * powers[np.minimum(position, len(powers) - 1)])))
    keys = [mix(sums[np.minimum(starts + n, ends)] - sums[starts] + np.uint64(n)) for n in (*BEGINNINGS, 1 << 40)]
    return (np.stack(keys, 1) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def windows(owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window and its text; the windows of a text overlap by half and hold all its words."""
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    counts = np.diff(bounds)
    many = np.where(counts > 0, np.maximum(1, -(-(counts - WINDOW) // (WINDOW // 2)) + 1), 0)
    text = np.repeat(np.arange(texts), many)
    number = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    return bounds[text] + number * (WINDOW // 2), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class RecurrentNetwork:
    """Window scores from the inputs of WINDOW words.

    The weights of both directions stand side by side: ``inputs`` and ``states`` give the
    update gate, reset gate and candidate of each.
    """

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "inputs": rng.normal(0, 0.3, (2, INPUTS, 3 * UNITS)), "states": rng.normal(0, 0.3, (2, UNITS, 3 * UNITS)),
            "bias": np.zeros((2, 1, 3 * UNITS)), "attention": rng.normal(0, 0.3, (2 * UNITS,)),
            "output": rng.normal(0, 0.3, (2 * UNITS,)), "offset": np.zeros(1)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _forward(self, x: np.ndarray, held: np.ndarray) -> tuple:
        """Scores and what the backward pass needs; ``x`` is (words, windows, inputs), ``held`` marks real words."""
        w = self.weights
        given = np.stack([x, x[::-1]]) @ w["inputs"][:, None] + w["bias"][:, None]
        state = np.zeros((2, x.shape[1], UNITS), np.float32)
        steps, states = [], []
        for t in range(len(x)):
            gates = _sigmoid(given[:, t, :, :2 * UNITS] + state @ w["states"][:, :, :2 * UNITS])
            update, reset = gates[..., :UNITS], gates[..., UNITS:]
            candidate = np.tanh(given[:, t, :, 2 * UNITS:] + (reset * state) @ w["states"][:, :, 2 * UNITS:])
            steps.append((state, update, reset, candidate))
            state = state + update * (candidate - state)
            states.append(state)
        both = np.stack(states)
        joined = np.concatenate((both[:, 0], both[::-1, 1]), -1)
        weight = np.where(held, joined @ w["attention"], -np.inf)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[..., None] * joined).sum(0)
        return pooled @ w["output"] + w["offset"], steps, joined, weight, pooled

    def scores(self, x: np.ndarray, held: np.ndarray) -> np.ndarray:
        return self._forward(x, held)[0]

    def gradients(self, x: np.ndarray, held: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss of windows that should be ``answers`` (0 or 1)."""
        w = self.weights
        score, steps, joined, weight, pooled = self._forward(x, held)
        error = ((_sigmoid(score) - answers) / len(answers)).astype(score.dtype)
        to_pooled = error[:, None] * w["output"]
        to_weight = weight * ((joined * to_pooled).sum(-1) - (pooled * to_pooled).sum(-1))
        to_joined = weight[..., None] * to_pooled + to_weight[..., None] * w["attention"]
        found = {"output": error @ pooled, "offset": error.sum(keepdims=True),
                 "attention": (to_weight[..., None] * joined).sum((0, 1)),
                 "inputs": np.zeros_like(w["inputs"]), "states": np.zeros_like(w["states"]), "bias": np.zeros_like(w["bias"])}
        to_states = np.stack((to_joined[..., :UNITS], to_joined[::-1, :, UNITS:]), 1)
        turned = np.stack((x, x[::-1]), 1)
        back = np.zeros_like(to_states[0])
        for t in range(len(x) - 1, -1, -1):
            state, update, reset, candidate = steps[t]
            back = back + to_states[t]
            to_candidate = back * update * (1 - candidate**2)
            to_update = back * (candidate - state) * update * (1 - update)
            to_reset_state = to_candidate @ w["states"][:, :, 2 * UNITS:].transpose(0, 2, 1)
            to_reset = to_reset_state * state * reset * (1 - reset)
            gates = np.concatenate((to_update, to_reset), -1)
            every = np.concatenate((gates, to_candidate), -1)
            found["inputs"] += turned[t].transpose(0, 2, 1) @ every
            found["bias"] += every.sum(1, keepdims=True)
            found["states"][:, :, :2 * UNITS] += state.transpose(0, 2, 1) @ gates
            found["states"][:, :, 2 * UNITS:] += (reset * state).transpose(0, 2, 1) @ to_candidate
            back = back * (1 - update) + to_reset_state * reset + gates @ w["states"][:, :, :2 * UNITS].transpose(0, 2, 1)
        return found


class Adam:
    """Steps of the Adam method over named weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = {n: np.zeros_like(w) for n, w in weights.items()}
        self.second = {n: np.zeros_like(w) for n, w in weights.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, g in gradients.items():
            self.first[name] += 0.1 * (g - self.first[name])
            self.second[name] += 0.01 * (g * g - self.second[name])
            change = self.first[name] / (1 - 0.9**self.step) / (np.sqrt(self.second[name] / (1 - 0.99**self.step)) + 1e-6)
            self.weights[name] -= (self.rate * change).astype(np.float32)


def entries_of_texts(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different table entries of each text, as pairs of entry and text."""
    pairs = np.unique(keys.ravel().astype(np.int64) | np.repeat(owner, INPUTS) << TABLE_BITS)
    return pairs & ((1 << TABLE_BITS) - 1), pairs >> TABLE_BITS


def evidence(entry: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each table entry the log odds that a text holding it is toxic, less those of any text.

    Entries are drawn towards zero as if two more texts of the usual mix held them.
    """
    toxic = np.bincount(entry, labels[text], 1 << TABLE_BITS)
    held = np.bincount(entry, minlength=1 << TABLE_BITS)
    usual = min(max(labels.mean(), 0.01), 0.99)
    share = (toxic + 2 * usual) / (held + 2)
    return (np.log(share / (1 - share)) - np.log(usual / (1 - usual))).astype(np.float32)


class ToxicityModel:
    """Scores whole texts; ``fit`` learns from labelled ones."""

    def __init__(self):
        self.network = RecurrentNetwork()
        self.table = np.zeros(1 << TABLE_BITS, np.float32)
        self.last = np.zeros(4)

    @staticmethod
    def _inputs(values: np.ndarray, first: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = first[None, :] + np.arange(WINDOW)[:, None]
        inside = np.minimum(at, len(values) - 1)
        held = (at < len(values)) & (owner[inside] == owner[first])
        return values[inside] * held[..., None], held

    def _window_scores(self, values: np.ndarray, first: np.ndarray, owner: np.ndarray, size: int = 512) -> np.ndarray:
        found = [self.network.scores(*self._inputs(values, first[i:i + size], owner)) for i in range(0, len(first), size)]
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    @staticmethod
    def _features(scores: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """A row for each text: one, the highest and the mean window score and the log of the number of windows."""
        starts = np.searchsorted(text, np.arange(texts))
        counts = np.bincount(text, minlength=texts)
        some = counts > 0
        rows = np.zeros((texts, 4))
        rows[:, 0] = 1
        if some.any():
            rows[some, 1] = np.maximum.reduceat(scores, starts[some])
            rows[some, 2] = np.add.reduceat(scores.astype(float), starts[some]) / counts[some]
            rows[some, 3] = np.log(counts[some])
        return rows

    def fit(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Learn from texts (``data`` cut at ``offsets``) with labels 0 and 1."""
        rng = np.random.default_rng(seed)
        starts, ends, owner = word_bounds(data, offsets)
        keys = word_keys(data, starts, ends)
        entry, text = entries_of_texts(keys, owner)
        # What a text says about its own words must not reach its own inputs while learning.
        fold = rng.permutation(len(labels)) % FOLDS
        values = np.zeros(keys.shape, np.float32)
        for i in range(FOLDS):
            own = fold[owner] == i
            others = fold[text] != i
            values[own] = evidence(entry[others], text[others], labels)[keys[own]]
        self.table = evidence(entry, text, labels)
        first, text = windows(owner, len(labels))
        scores = np.array([values[a:a + WINDOW, -1].sum() for a in first.tolist()])
        optimizer = Adam(self.network.weights, 0.01)
        for step in range(STEPS):
            if step % (STEPS // 4) == 0:
                if step:
                    scores = self._window_scores(values, first, owner)
                order = np.lexsort((-scores, text))
                rank = np.arange(len(text)) - np.searchsorted(text, text)
                sides = [order[(rank < n) & (labels[text] == label)] for label, n in ((1, 1), (0, 3))]
            part = np.concatenate([rng.choice(side, 32) for side in sides if len(side)])
            optimizer.rate = 0.01 * (1 - step / STEPS)
            optimizer.apply(self.network.gradients(*self._inputs(values, first[part], owner), labels[text[part]]))
        scores = self._window_scores(values, first, owner)
        self._fit_last(self._features(scores, text, len(labels)), labels)

    def _fit_last(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Newton steps of the logistic unit, with a slight pull to zero."""
        for _ in range(30):
            p = _sigmoid(rows @ self.last)
            slope = rows.T @ (labels - p) - 0.1 * self.last
            self.last = self.last + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(4), slope)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic; 0 for a text without words."""
        starts, ends, owner = word_bounds(data, offsets)
        first, text = windows(owner, len(offsets) - 1)
        values = self.table[word_keys(data, starts, ends)]
        rows = self._features(self._window_scores(values, first, owner), text, len(offsets) - 1)
        return np.where(np.bincount(text, minlength=len(rows)) > 0, _sigmoid(rows @ self.last), 0.0)


def fit_toxicity(frame: DataFrame, labels: DataFrame, key: str = "doc_id", column: str = "text",
                 label: str = "toxic") -> ToxicityModel | None:
    """Learn from the texts of ``frame`` that have a ``label`` of 0 or 1 in ``labels``; None unless there are both.

    The sample is bounded: about SAMPLE_TEXTS labelled keys of each label, picked by a hash of
    the key, so only those few keys meet the texts.  Null keys, texts without words and texts
    of more than SAMPLE_CHARACTERS aren't learned from; equal texts of one label count once.
    """
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("key").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    scale = 1 << 30
    shares = F.when(F.col("label") == 1, min(scale, scale * SAMPLE_TEXTS // counts[1])).otherwise(
        min(scale, scale * SAMPLE_TEXTS // counts[0]))
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(scale)) < shares).distinct().limit(4 * SAMPLE_TEXTS)
    texts = frame.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text")).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.length("text") <= SAMPLE_CHARACTERS))
    picked = texts.join(F.broadcast(chosen), "key").select("label", "text").distinct().limit(4 * SAMPLE_TEXTS).toPandas()
    if picked["label"].nunique() < 2:
        return None
    picked = picked.sort_values(["label", "text"])
    found = [t.encode() for t in picked["text"]]
    model = ToxicityModel()
    model.fit(np.frombuffer(b"".join(found), np.uint8), np.cumsum([0, *map(len, found)]), picked["label"].to_numpy())
    return model


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [shared.value.score(data, offsets) for _, data, offsets in text_chunks(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate([*scores, np.zeros(0)]))],
                                         names=["id", "score"])


def score_toxicity(frame: DataFrame, model: ToxicityModel | None, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row (``key``, ``score``) for each input row: the probability that its whole text is toxic.

    Null and empty texts and those without words have 0, and so has every text without a
    model.  Repeated rows and null keys are kept; other columns are left out.
    """
    rows = frame.select(F.col(key).alias("id"), F.col(column).cast("string").alias("text"))
    if model is None:
        return rows.select(F.col("id").alias(key), F.lit(0.0).alias("score"))
    shared = frame.sparkSession.sparkContext.broadcast(model)
    scored = rows.mapInArrow(task_function(_score, shared), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", key)
