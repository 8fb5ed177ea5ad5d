"""The toxicity network against plain loops and on held-out texts, all made up for these tests."""

import random

import numpy as np
import pytest

from botsift.llm import toxicity


def plain_score(weights, inputs):
    """The score of one window, a word and a unit at a time."""
    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    units, states = toxicity.UNITS, []
    for direction, words in enumerate((inputs, inputs[::-1])):
        state, own = np.zeros(units), []
        for word in words:
            given = word @ weights["inputs"][direction] + weights["bias"][direction][0]
            from_state = weights["states"][direction]
            update = sigmoid(given[:units] + state @ from_state[:, :units])
            reset = sigmoid(given[units:2 * units] + state @ from_state[:, units:2 * units])
            candidate = np.tanh(given[2 * units:] + (reset * state) @ from_state[:, 2 * units:])
            state = (1 - update) * state + update * candidate
            own.append(state)
        states.append(own[::-1] if direction else own)
    joined = [np.concatenate(pair) for pair in zip(*states)]
    weight = np.exp([j @ weights["attention"] for j in joined])
    return sum(w * j for w, j in zip(weight / weight.sum(), joined)) @ weights["output"] + weights["offset"][0]


def test_network_matches_plain_loops():
    rng = np.random.default_rng(0)
    network = toxicity.RecurrentNetwork()
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    x = rng.normal(size=(6, 4, toxicity.INPUTS))
    found = network.scores(x, np.ones((6, 4), bool))
    assert np.allclose(found, [plain_score(network.weights, x[:, i]) for i in range(4)])


def test_gradients_match_small_changes():
    rng = np.random.default_rng(1)
    network = toxicity.RecurrentNetwork()
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    x, answers = rng.normal(size=(5, 3, toxicity.INPUTS)), np.array([1, 0, 1])
    held = np.ones((5, 3), bool)
    held[3:, 1] = False

    def loss():
        scores = network.scores(x, held)
        return np.mean(np.log1p(np.exp(scores)) - answers * scores)

    for name, gradient in network.gradients(x, held, answers).items():
        weight = network.weights[name]
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            before = weight[at]
            weight[at] = before + 1e-5
            above = loss()
            weight[at] = before - 1e-5
            below = loss()
            weight[at] = before
            assert gradient[at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_windows_hold_every_word_and_overlap():
    owner = np.repeat([0, 2, 3], [5, 100, toxicity.WINDOW])
    first, text = toxicity.windows(owner, 5)
    assert text.tolist() == [0] + [2] * 6 + [3]
    covered = {i for a, t in zip(first, text) for i in range(a, a + toxicity.WINDOW) if i < len(owner) and owner[i] == t}
    assert covered == set(range(len(owner)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    made = []
    for i in range(400):
        text = rng.choices(words, k=rng.choice((5, 60, 300)))
        toxic = i % 4 == 0
        if toxic:
            for _ in range(1 + len(text) // 60):
                text[rng.randrange(len(text))] = rng.choice(["zonk", "zonker", "Blarg", "vexi" + rng.choice(words)])
        made.append((i, " ".join(text), int(toxic)))
    return made


def test_held_out_texts_are_told_apart(spark, rows):
    labelled = spark.createDataFrame([r for r in rows if r[0] % 5] + [(-1, None, 1), (-2, "zonk", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled)
    asked = [r for r in rows if r[0] % 5 == 0] + [(1000, None, 0), (1001, " \n", 0), (None, "ab", 0), (1002, "ab " * 50_000, 0),
                                                  (1003, "ab " * 50_000 + " zonk zonk Blarg " + "ab " * 50_000, 1)]
    frame = spark.createDataFrame(asked, "doc_id long, text string, Score int").repartition(3)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert len(found) == len(asked)
    assert found[1000] == found[1001] == 0
    assert all(0 <= s <= 1 for s in found.values())
    right = [(found[key] >= 0.5) == bool(label) for key, text, label in asked]
    assert np.mean(right) > 0.95
    assert found[1003] > found[1002]
    assert toxicity.score_toxicity(frame.where("false"), model).count() == 0


def test_without_both_labels_nothing_is_toxic(spark, rows):
    clean = spark.createDataFrame([r for r in rows if not r[2]], "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(clean, clean) is None
    assert toxicity.score_toxicity(clean, None).where("score > 0").count() == 0
