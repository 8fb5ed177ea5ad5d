import collections

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from botsift.operators import dialogs, text
from botsift.plans import dialog_jobs
from botsift.plans import dialog_sql
from botsift.sources.tables import read_table

from oracle import assert_same


def _brute_force_terms(spark, base):
    expected = {}
    for d in dialog_jobs.documents(spark, base).collect():
        toks = regex.findall(r"[\p{L}\p{N}_]{2,}", d["text_concat"].lower())
        for term, n in collections.Counter(toks + [a + " " + b for a, b in zip(toks, toks[1:])]).items():
            expected[(d["dialog_id"], d["participant_index"], term)] = n
    return expected


def test_term_counts_across_message_and_chunk_boundaries(spark, odd, monkeypatch):
    monkeypatch.setattr(text, "CHUNK_MESSAGES", 3)
    msgs = dialogs.distinct_messages(read_table(spark, odd, "chat_messages"))
    got = {(r["dialog_id"], r["participant_index"], r["term"]): r["count"]
           for r in text.message_term_counts(msgs).collect()}
    assert got == _brute_force_terms(spark, odd)


def test_documents_with_small_chunks(spark, odd, monkeypatch):
    monkeypatch.setattr(dialogs, "CHUNK_MESSAGES", 2)
    assert_same(dialog_jobs.documents(spark, odd), dialog_sql.DOCUMENTS_SQL, odd)


def test_transcript_turns_match_a_window(spark, odd):
    from pyspark.sql import Window
    msgs = dialogs.distinct_messages(read_table(spark, odd, "chat_messages"))
    got = dialogs.transcript_turns(msgs, width=4).select("dialog_id", "pos", "turn")
    w = Window.partitionBy("dialog_id").orderBy(F.col("message").asc_nulls_last(), "pos")
    want = msgs.select("dialog_id", "pos", F.row_number().over(w).cast("bigint").alias("turn"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return 0.0
    return float(np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg]))
