"""Corpus report on small hand-built dialogs, and invariance under
repartitioning."""

import pytest
from pyspark.sql import functions as F

from botsift.operators import analysis, dialogs
from botsift.sources.tables import read_table

MSG = "dialog_id string, split string, pos bigint, message bigint, participant_index bigint, text string"
LAB = "dialog_id string, participant_index bigint, is_bot bigint, num_estimates bigint, consent double"


def _chat(spark):
    # Made-up dialogs: d5 has exactly five messages, d6 six (one with NULL
    # text, one with emoji), dx six messages of an unlabelled participant.
    rows = [("d5", "train", i, i + 1, i % 2, "hi, there") for i in range(5)]
    rows += [("d6", "train", 0, 1, 0, "a."), ("d6", "train", 1, 2, 1, None), ("d6", "train", 2, 3, 0, "😀😀"),
             ("d6", "train", 3, 4, 1, "no stop"), ("d6", "train", 4, 5, 0, "x,y"), ("d6", "train", 5, 6, 1, "")]
    rows += [("d6", "train", 5, 6, 1, "")]  # a repeated delivery
    rows += [("dx", "train", i, i + 1, 0, "text.") for i in range(6)]
    labels = [("d5", 0, 0, 1, 1.0), ("d5", 1, 1, 1, 1.0), ("d6", 0, 0, 2, 0.9), ("d6", 1, 1, 2, 0.9),
              ("d6", 1, 1, 2, 0.9)]
    return spark.createDataFrame(rows, MSG), spark.createDataFrame(labels, LAB)


def test_more_than_five_and_null_text_counting(spark):
    chat, labels = _chat(spark)
    row = analysis.analyze_dialogs(chat, labels).collect()[0]
    # Only d6 is kept: 6 messages, NULL text counted as a message without punctuation.
    assert (row["num_dialogs"], row["num_bot_dialogs"], row["num_human_dialogs"]) == (1, 1, 0)
    assert row["avg_dialog_length"] == 2 + 2 + 7 + 3 + 0
    assert row["avg_text_length"] == pytest.approx(14 / 5)
    assert row["avg_num_messages"] == 6.0
    assert row["punctuation_is_bot_corr"] is None


def test_null_text_skipped_drops_below_the_cut(spark):
    chat, labels = _chat(spark)
    row = analysis.analyze_dialogs(chat, labels, null_text="skip").collect()[0]
    assert row["num_dialogs"] == 0 and row["num_bot_dialogs"] == 0 and row["num_human_dialogs"] == 0
    assert row["avg_dialog_length"] is None and row["punctuation_is_bot_corr"] is None


def test_features_per_dialog(spark):
    chat, labels = _chat(spark)
    features = analysis.dialog_features(dialogs.distinct_messages(chat, "train"), dialogs.clean_labels(labels))
    got = {r["dialog_id"]: r for r in features.collect()}
    assert set(got) == {"d5", "d6"}
    assert got["d6"]["mean_punct"] == pytest.approx(2 / 6)
    assert got["d5"]["num_messages"] == 5 and got["d5"]["has_bot"] == 1


def test_correlation_with_varying_punctuation(spark):
    rows, labels = [], []
    for d, (bot, punct) in enumerate([(1, 6), (0, 1), (1, 4), (0, 0)]):
        for i in range(6):
            rows.append((f"d{d}", "train", i, i, i % 2, "a, b" if i < punct else "a b"))
        labels += [(f"d{d}", 0, 0, 1, 1.0), (f"d{d}", 1, bot, 1, 1.0)]
    row = analysis.analyze_dialogs(spark.createDataFrame(rows, MSG), spark.createDataFrame(labels, LAB)).collect()[0]
    import numpy as np
    x, y = np.array([1, 1 / 6, 4 / 6, 0]), np.array([1, 0, 1, 0])
    assert row["punctuation_is_bot_corr"] == pytest.approx(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_report_does_not_depend_on_partitioning(spark, odd, parts):
    chat = read_table(spark, odd, "chat_messages")
    labels = read_table(spark, odd, "participant_labels")
    base = analysis.analyze_dialogs(chat, labels).collect()[0]
    moved = analysis.analyze_dialogs(chat.repartition(parts, F.rand(parts)), labels.repartition(parts)).collect()[0]
    for name in analysis.REPORT_COLUMNS:
        if base[name] is None:
            assert moved[name] is None
        else:
            assert moved[name] == pytest.approx(base[name], rel=1e-12)
