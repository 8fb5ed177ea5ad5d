"""Periodic runs against a search of all periods, on small texts made up for these tests."""

import hashlib
import random
import re

import pytest

from botsift.llm import periodic_runs

ODD_TEXTS = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "\x0ba\x00b " * 9, "é" * 3000, "x y " * 40,
             " b b b b b b c c c c c c ", "long " * 20_000]


def all_runs(words):
    """Every run of the words, by start and then period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start:start + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = []
    for _ in range(150):
        words = rng.choices(["a", "b", "Ab", "ß"], k=rng.randint(0, 60))
        unit = words[:rng.randint(1, 12)]
        made.append(rng.choice((" ", "  ", "\n")).join(words[:rng.randint(0, 40)] + unit * rng.randint(2, 6) + words[:5]))
    return ODD_TEXTS + made


def test_runs_match_a_search_of_all_periods(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "a", None), (None, "b " * 7, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, Runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(frame).collect() if r.doc_id != 3}
    assert periodic_runs.collapse_runs(frame).count() == len(rows)
    for key, text, _ in rows:
        if key == 3:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 20_000, 1)] if words[:1] == ["long"] else all_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in found[key].runs] == runs
        assert found[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_digests_name_the_longest_run(spark):
    text = "a a a a a a b c b c b c b c"
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = periodic_runs.run_digests(frame).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 6, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,6,1\n6,8,2\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
    assert periodic_runs.run_digests(frame.where("false")).count() == 0
