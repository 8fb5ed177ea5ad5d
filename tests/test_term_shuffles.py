"""Terms are counted where a document's texts meet, and long documents still add up."""

import collections
import re

from pyspark.sql import functions as F

from botsift.operators import models, text as tx
from botsift.plans import training_jobs

# Messages made up for these tests.
SAID = [("a", 0, "Hi there, hi there"), ("a", 1, None), ("a", 1, None), ("a", 2, "hi all"), ("b", 0, "x"),
        ("c", 3, "long one"), ("c", 9000, "two three"), ("c", 20000, "four long one"), (None, 1, "no name"), (None, 9000, "name")]


def messages(spark, rows=SAID):
    return spark.createDataFrame(rows, "dialog_id string, pos bigint, text string").withColumn("participant_index", F.lit(0))


def expected(rows=SAID):
    counts = collections.Counter()
    for key in {r[0] for r in rows}:
        words = re.findall(r"\w{2,}", " ".join(t or "" for _, t in sorted({r[1:] for r in rows if r[0] == key})).lower())
        counts.update((key, t) for t in words + [f"{a} {b}" for a, b in zip(words, words[1:])])
    return dict(counts)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_short_and_long_documents_have_the_terms_of_their_joined_messages(spark):
    found = tx.message_term_counts(messages(spark), copies=True).collect()
    assert {(r["dialog_id"], r["term"]): r["count"] for r in found} == expected()
    assert len(found) == len(expected())


def test_terms_of_short_documents_are_not_shuffled(spark):
    for counts in (tx.message_term_counts(messages(spark, SAID[:5])), tx.text_term_counts(messages(spark), ["dialog_id"])):
        assert not re.search(r"hashpartitioning\([^)]*term", final_plan(counts))


def test_training_terms_are_kept_in_files_and_a_vocabulary_keeps_none(spark, tmp_path):
    chat = messages(spark, [("a", 0, "Hi there"), ("b", 0, "hi you"), ("c", 0, "not labelled, hi")])
    chat.withColumn("split", F.lit("train")).write.parquet(f"{tmp_path}/chat_messages.parquet")
    spark.createDataFrame([("a", 0, 1, 3, 1.0), ("b", 0, 0, 3, 0.5), ("d", 0, 1, 3, 1.0)],
                          "dialog_id string, participant_index int, is_bot int, num_estimates int, consent double") \
        .write.parquet(f"{tmp_path}/participant_labels.parquet")
    kept = training_jobs.prepare_training_table(spark, str(tmp_path)).doc_terms
    assert {(r["dialog_id"], r["term"]) for r in kept.collect()} == {
        ("a", "hi"), ("a", "there"), ("a", "hi there"), ("b", "hi"), ("b", "you"), ("b", "hi you")}
    assert kept.inputFiles()
    vocabulary = training_jobs.vocabulary(spark, str(tmp_path))
    assert vocabulary.collect() == []  # only one document agrees enough, and a term needs two
    assert all("chat_messages" in file for file in vocabulary.inputFiles()) and vocabulary.inputFiles()


def test_documents_are_weighted_without_a_shuffle_and_like_single_terms(spark):
    vocabulary = tx.fit_vocabulary(tx.message_terms(messages(spark), copies=True), 4, min_df=1).localCheckpoint()
    documents = tx.message_terms(messages(spark), copies=True).localCheckpoint()
    weights = [{(r["dialog_id"], r["term"]): r["weight"] for r in tx.tfidf_long(found, vocabulary).collect()}
               for found in (documents, tx.term_rows(documents))]
    assert weights[0] == weights[1] and set(weights[0]) == set(expected())
    whole, *shuffled = final_plan(tx.tfidf_arrays(documents, vocabulary)).split("Exchange hashpartitioning")
    assert "MapInArrow" in whole and len(shuffled) == 1 and "NOT whole" in shuffled[0]


def test_a_model_fitted_on_matched_documents_is_the_same(spark):
    documents = tx.message_terms(messages(spark), copies=True).filter("dialog_id < 'c'").localCheckpoint()
    labels = spark.createDataFrame([("a", 0, 1), ("b", 0, 0)], "dialog_id string, participant_index int, is_bot int")
    found = [models.fit_bot_model(documents, labels, min_df=1, matched=matched) for matched in (False, True)]
    assert found[0].coef.tolist() == found[1].coef.tolist() and len(found[0].coef) == 6
    assert {r["dialog_id"] for r in found[1].score_terms(labels, documents).collect()} == {"a", "b"}
