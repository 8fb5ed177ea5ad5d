"""Verdicts message by message, and the order in which people should label."""

import pytest
from oracle import assert_same
from botsift.operators.running import number_rows
from botsift.plans import labelling_jobs, labelling_sql


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_verdicts_match_those_of_every_prefix(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert_same(labelling_jobs.messages_until_verdict(spark, base), labelling_sql.MESSAGES_UNTIL_VERDICT_SQL, base)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_labelling_order_matches_reference_sql(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert_same(labelling_jobs.participants_to_label(spark, base), labelling_sql.PARTICIPANTS_TO_LABEL_SQL, base)


def test_row_numbers_follow_the_order_over_all_partitions(spark):
    rows = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS value")
    assert all(r["place"] == r["value"] + 1 for r in number_rows(rows, ["value"], "place").collect())
    assert number_rows(rows.filter("false"), ["value"], "place").count() == 0


def test_labelled_participants_are_left_out_once_for_counts_and_terms(spark, odd, monkeypatch):
    monkeypatch.setattr(labelling_jobs, "number_rows", lambda scored, *_: scored)
    read = labelling_jobs.participants_to_label(spark, odd).inputFiles()
    assert not any("participant_labels" in file for file in read)
