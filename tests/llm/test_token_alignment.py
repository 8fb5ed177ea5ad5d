"""Alignment of two vocabularies against one token pair at a time, on texts made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from botsift.llm import token_alignment
from botsift.llm.byte_tokens import vocabulary_path

ODD_TEXTS = [None, "", " ", "  ", "a ", " a", "a  b", "\n x\t ", "<|endoftext|> </s><s>", "a▁b", "▁", "日本語 テキスト", "\x00 é﻿",
             "word " * 500, "aaaa" * 200, "don't   stop\n\n now ", "🙂 🙂🙂"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé the 1.\n🙂▁" if i % 9 == 0 else "abé the 1.\n🙂", k=rng.randint(0, 40))) for i in range(300)]
    return list(enumerate(ODD_TEXTS + texts)) + [(3, "a "), (None, "the the")]


def second_bytes(model, token):
    piece = model.id_to_piece(token)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(token) else piece.replace("▁", " ").encode()


def expected(rows):
    first = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    names = {rank: token for token, rank in token_alignment.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")).items()}
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    found = []
    for key, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spans = []
        for ids, size in ((a, lambda i: len(names[i])), (b, lambda i: len(second_bytes(second, i)))):
            ends = [0]
            for token in ids:
                ends.append(ends[-1] + size(token))
            spans.append(ends)
        if text and b"".join(second_bytes(second, i) for i in b) != b" " + text.encode():
            a, b, spans = [], [], [[0], [0]]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if spans[0][i] < spans[1][j + 1] and spans[1][j] < spans[0][i + 1]]
        common = sorted(set(spans[0][1:]) & set(spans[1][1:]))
        groups, start = [], 0
        for end in common:
            groups.append("|".join(",".join(str(t) for i, t in enumerate(ids) if start <= ends[i] < end)
                                   for ids, ends in zip((a, b), spans)))
            start = end
        found.append((key, len(a), len(b), len(groups), links, ";".join(groups)))
    documents = Counter(link for row in found for link in set(row[4]))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    return Counter((key, a, b, g, len(links), text, sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links))
                   for key, a, b, g, links, text in found)


@pytest.mark.parametrize("limits", [{}, {"PIECE_CHARACTERS": 50, "BLOCK_LINKS": 100, "WORD_ENTRIES": 30}])
def test_alignment_matches_single_token_pairs(spark, rows, limits):
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Links string").repartition(3)
    paths = vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model")
    if limits:
        pairs = token_alignment.TokenPairs(token_alignment.read_ranks(paths[0]), open(paths[1], "rb").read())
        whole = [(c.tolist(), ";".join(g or []), x.tolist(), n.tolist()) for c, g, x, n in pairs.align([r[1] or "" for r in rows])]
        with pytest.MonkeyPatch.context() as patch:
            for name, value in limits.items():
                patch.setattr(token_alignment, name, value)
            cut = [(c.tolist(), ";".join(g or []), x.tolist(), n.tolist()) for c, g, x, n in pairs.align([r[1] or "" for r in rows])]
        assert cut == whole
        return
    assert Counter(map(tuple, token_alignment.align_vocabularies(frame, *paths).collect())) == expected(rows)
    assert token_alignment.align_vocabularies(frame.where("false"), *paths).count() == 0


def test_digest_replaces_the_groups(spark):
    frame = spark.createDataFrame([(1, "the"), (2, "")], "doc_id long, text string")
    paths = vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model")
    whole = {r.doc_id: r.groups for r in token_alignment.align_vocabularies(frame, *paths).collect()}
    short = {r.doc_id: r.groups for r in token_alignment.align_vocabularies(frame, *paths, keep_groups=False).collect()}
    assert short == {1: hashlib.sha256(whole[1].encode()).hexdigest(), 2: ""}
