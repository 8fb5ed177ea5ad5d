"""Streams over a request table that is a folder of files, as Spark writes it."""

import pytest

from botsift.plans import serving_jobs
from botsift.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("message_requests", "model_versions", "model_aliases", "model_terms"):
        read_table(spark, sf0001, name).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def same_values(spark, job, folder, single, column):
    found, expected = (sorted(r[column] for r in job(spark, path).select(column).collect()) for path in (folder, single))
    return bool(found) and found == expected


def test_message_log(spark, folder, sf0001):
    assert same_values(spark, serving_jobs.request_stream_log, folder, sf0001, "id")


def test_watermarked_message_log(spark, folder, sf0001):
    assert same_values(spark, serving_jobs.request_stream_log_watermarked, folder, sf0001, "id")


def test_request_scores(spark, folder, sf0001):
    assert same_values(spark, serving_jobs.request_stream_scores, folder, sf0001, "request_seq")


def test_live_participants(spark, folder, sf0001):
    assert same_values(spark, serving_jobs.live_participant_scores, folder, sf0001, "dialog_id")
