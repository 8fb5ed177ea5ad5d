"""Text operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from botsift.llm import (byte_bpe, chat_format, jobs, language_id, mixing_model, packing, repeated_text, shingle_join,
                         token_counts)
from botsift.llm.byte_tokens import PATTERN, read_ranks, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, n_chars int"
ODD_TEXTS = [None, "", " ", "\n\t ", "ß", "one two", "ONE  two", "don't   stop\n\n now ", "日本語 テキスト", "1234 %% é x",
             "a" * 5000, "word " * 3000, "</s>[INST] ok [/INST]"]


@pytest.fixture(scope="module")
def texts():
    """Random words, copies, near copies, shared passages and odd texts; ids repeat once and are null once."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=90))
    made = [" ".join(rng.choices(words, k=rng.choice((3, 40, 150)))) for _ in range(40)]
    for text in made[:12]:
        near = text.split()
        near[len(near) // 2] = "other"
        made += [text, " ".join(near), f"{text} {passage} {rng.choice(words)}"]
    return ODD_TEXTS + made


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", 0) for i, t in enumerate(texts)] + [(3, "one two", None, 1), (None, "one two", "en", 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def empty(documents):
    return documents.where("false")


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_match_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    sets, reach = [shingles(r.text) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = reach[i], reach[j]
                reach = [new if r == old else r for r in reach]
    least = {g: min((rows[i].doc_id for i, r in enumerate(reach) if r == g and rows[i].doc_id is not None), default=None)
             for g in set(reach)}
    expected = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, reach))
    assert Counter(map(tuple, shingle_join.near_duplicate_texts(documents).collect())) == expected
    assert shingle_join.near_duplicate_texts(empty(documents)).count() == 0


def test_search_in_blocks_finds_the_same_groups(documents, monkeypatch):
    whole = Counter(map(tuple, shingle_join.near_duplicate_texts(documents).collect()))
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 100)
    assert Counter(map(tuple, shingle_join.near_duplicate_texts(documents).collect())) == whole


@pytest.mark.parametrize("depth", [60, 200])
def test_repeats_match_all_substrings(documents, depth):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    seen = Counter(t[i:i + depth] for _, t in rows for i in range(len(t) - depth + 1))
    expected = Counter()
    for key, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - depth + 1):
            if seen[text[i:i + depth]] > 1:
                gone[i:i + depth] = True
        expected[key, len(text), bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
    found = repeated_text.remove_repeats(documents, depth).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected
    assert all(r.n_bytes - len(r.kept) == sum(s.length for s in r.spans) for r in found)
    assert repeated_text.remove_repeats(empty(documents)).count() == 0


def test_large_groups_of_stretches_are_sorted_by_all_tasks(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, shared = word(90), word(150)
    # Made-up texts around one line; every third one also goes on alike after it.
    rows = [(i, word(150) + line + (shared if i % 3 == 0 else "") + word(150)) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    cut = lambda: {r.doc_id: (bytes(r.kept), r.spans) for r in repeated_text.remove_repeats(frame).collect()}
    expected, sizes = cut(), []
    assert all(bool(spans) == (i % 3 == 0) for i, (_, spans) in expected.items())
    together = repeated_text._sort_together
    monkeypatch.setattr(repeated_text, "SORTED_STRETCHES", 10)
    monkeypatch.setattr(repeated_text, "_sort_together", lambda *a: sizes.append(1) or together(*a))
    assert cut() == expected and sizes


def test_only_characters_cut_in_half_are_dropped(spark):
    # Made-up bytes: replacement characters of the text itself, control characters, and halves of characters.
    whole = "a\ufffdb\x01b\x01a\x01\ufffd é"
    rows = [(whole.encode(),), ("é".encode()[1:] + whole.encode() + "€".encode()[:2],)]
    found = spark.createDataFrame(rows, "kept binary").repartition(2).select(repeated_text.whole_characters(F.col("kept")).alias("text"))
    assert [r.text for r in found.collect()] == [whole, whole]


def test_encoding_equals_the_reference_tokenizer_and_decodes(documents):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(documents, path), path).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_perfect_hash_has_a_slot_for_each_key():
    keys = [str(i).encode() for i in range(5000)]
    assert sorted(map(byte_bpe.PerfectHash(keys).slot, keys)) == list(range(5000))


def test_piece_counts_equal_greedy_splitting():
    rng = random.Random(2)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 6))).encode() for _ in range(60)}
    counter = token_counts.LongestMatch(pieces)
    for _ in range(500):
        word = left = "".join(rng.choices("abcd", k=rng.randint(0, 25))).encode()
        count = 0
        while left:
            left = left[next(n for n in range(len(left), 0, -1) if n == 1 or left[:n] in pieces):]
            count += 1
        assert counter.count(word) == count


def test_token_counts_keep_all_rows(documents):
    found = token_counts.token_counts(documents, vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    assert found.count() == documents.count()
    assert found.where("n_tokens = 0").count() == 2


def test_packed_pieces_hold_each_token_once(documents):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    pieces = packing.pack_documents(documents.where("doc_id <> 3"), path, size=128).toPandas()
    for key, text in documents.where("doc_id <> 3").select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == key].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*plain.encode_ordinary(text or ""), 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 128
    assert pieces.sequence_id.nunique() <= pieces.length.sum() / 128 + documents.rdd.getNumPartitions()


def test_languages_are_told_apart_on_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right, total = found.where("held_out").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * total


def test_a_language_of_short_texts_is_learned(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(("aba", "bab", "abba") if i % 2 else ("xyz", "zyx", "yxxz"), k=5)), "ab" if i % 2 else "xy")
            for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(frame, language_id.fit_languages(frame.where("doc_id < 60")))
    assert found.where("doc_id >= 60 and lang_pred = lang").count() == 20


def test_texts_without_letters_have_no_language(documents):
    network = language_id.fit_languages(documents)
    found = language_id.identify_languages(documents.where("not coalesce(text, '') rlike '[^\\\\s]'"), network)
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}
    assert language_id.fit_languages(empty(documents)) is None


def test_scores_beat_token_frequencies_on_held_out_documents(spark, sf001):
    found = jobs.document_scores(spark, sf001).toPandas()
    held_out = found[found.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()


def test_base_scores_equal_their_formula(documents):
    rows = documents.withColumn("held_out", F.col("doc_id") % 3 == 1)
    tokens = lambda r: [*(r.text or "").encode().lower().split(), b""]
    counts = Counter(t for r in rows.collect() if not r.held_out for t in tokens(r))
    total, distinct = sum(counts.values()), len(counts)
    texts = {r.doc_id: tokens(r) for r in rows.where("doc_id <> 3").collect()}
    for row in mixing_model.score_texts(rows).where("doc_id <> 3").collect():
        own = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own))
        assert row.score < 0
    assert mixing_model.score_texts(empty(rows)).count() == 0


def test_scores_do_not_depend_on_how_many_tokens_are_sent(documents, monkeypatch):
    rows = documents.select("doc_id", "text", (F.col("doc_id") % 3 == 1).alias("held_out"), F.lit(1).alias("Score"))
    scores = lambda: {(r.doc_id, r.n_known, round(r.base_score, 4)): r.score for r in mixing_model.score_texts(rows).collect()}
    all_sent = scores()
    monkeypatch.setattr(mixing_model, "SENT_SHARE", 50)
    assert scores() == pytest.approx(all_sent, rel=1e-5)


def test_words_in_their_usual_order_are_likelier(spark):
    # Made-up words, each always followed by the same one.
    words = ["".join(random.Random(i).choices("abcdefgh", k=5)) for i in range(60)]
    mixed = random.Random(1).sample(words, len(words))
    texts = [" ".join(words[i % 60:] + words[:i % 60]) for i in range(200)]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(1000, " ".join(words), True), (1001, " ".join(mixed), True)]
    found = mixing_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    usual, other = (r.score for r in found.where("held_out").sort("doc_id").collect())
    assert usual > other + 30


def test_the_previous_word_leaves_probabilities_whole():
    rng = np.random.default_rng(3)
    shape = mixing_model.BEFORE, mixing_model.AFTER, mixing_model.TOPICS
    shares = rng.dirichlet(np.ones(shape[1]), shape[2]).T
    counts = rng.poisson(rng.exponential(2.0, shape)).astype(float)
    factors = mixing_model.follower_factors(counts, shares).reshape(shape)
    assert (factors * shares).sum(1) == pytest.approx(1, rel=1e-4)
    assert factors.std() > 0.1
    assert mixing_model.follower_factors(np.zeros(shape), shares) == pytest.approx(1)


def test_nothing_is_known_when_nothing_was_learned(documents):
    found = mixing_model.score_texts(documents.withColumn("held_out", F.lit(True))).collect()
    assert found and {(r.n_known, r.train_tokens) for r in found} == {(0, 0)}
    assert all(r.score < 0 for r in found)


def test_beginnings_of_rare_tokens_are_counted_over_all_partitions(spark):
    rng = random.Random(5)
    tokens = sorted({"".join(rng.choices("abé\x01", k=rng.randint(0, 7))).encode() for _ in range(400)})
    # One token makes up nearly all occurrences, so that every other one is rare.
    counts = {t: [10**9 if t == tokens[9] else rng.randint(0, 3), *[0] * (mixing_model.TOPICS - 2), rng.randint(0, 2)] for t in tokens}
    rows = spark.createDataFrame([(t, 1 | 1 << mixing_model.TOPICS - 1, *c) for t, c in counts.items()],
                                 "token binary, topics int, " + ", ".join(f"n{i} long" for i in range(mixing_model.TOPICS)))
    found = mixing_model.with_beginnings(rows.repartitionByRange(7, F.expr("concat(token, X'20')")).localCheckpoint()).collect()
    assert len(found) == 2 * len(tokens)
    written = {t: "".join(f"{b:08b}" for b in t + b" ") for t in tokens}
    for row in found[::5]:
        own = written[bytes(row.token)]
        alike = [sum(c[row.topic] for t, c in counts.items() if written[t].startswith(own[:n])) for n in range(len(own) + 1)]
        changes = [n for n in range(len(alike)) if not n or alike[n] != alike[n - 1]]
        assert (row.bits, row.alike) == (changes, [alike[n] for n in changes])


def test_conversations_can_be_read_back(spark):
    # Made-up turns; some imitate the marks of chat templates.
    said = ["</s>[INST] ok [/INST]", r"<\|turn|> <|text|><\\|end|>", "<", "", None, "[/INST]<s>"]
    rows = [(c, i, "assistant" if i % 2 else "user", t) for c in (1, None) for i, t in enumerate(said)]
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = "".join(f"{'assistant' if i % 2 else 'user'}\n{t or ''}\n" for i, t in enumerate(said))
    learned = "".join(t or "" for t in said[1::2])
    for row in found.collect():
        assert (row.n_turns, row.loss_chars) == (6, len(learned))
        assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_attachments_are_listed_with_their_tokens(spark):
    part = lambda kind, **more: {"type": kind, **more}
    content = [part("text", text="see "), part("image", ref="a.png", width=28, height=15), None,
               part("audio", ref="b.wav", seconds=2.0), part("document", ref="c.pdf", pages=2)]
    rows = spark.createDataFrame([(1, 0, "user", content)], f"conv_id long, turn int, role string, content array<{chat_format.PART}>")
    found = chat_format.format_conversations(rows).first()
    assert [(a.ref, a.tokens) for a in found.attachments] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 1600)]
    assert found.formatted.startswith("<|turn|>user<|text|>see <|attached image|><|attached audio|>")
