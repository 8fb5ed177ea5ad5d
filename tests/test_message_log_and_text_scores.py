"""State of the message log and kept text scores; all requests are made up for these tests."""

import datetime
import json
import uuid

from pyspark.sql import functions as F

from botsift.streaming import queries

DIALOG = "0b0e7a54-5f0c-4d39-9c57-0d1a2b3c4d5e"


def message_id(i):
    return str(uuid.UUID(int=i, version=4))


def write_requests(spark, folder, rows):
    """One file for each list of (request_seq, hour, id number, text)."""
    start = datetime.datetime(2026, 1, 1)
    for n, part in enumerate(rows):
        bodies = [(seq, start + datetime.timedelta(hours=hour), json.dumps(
            {"text": text, "dialog_id": DIALOG, "id": message_id(i), "participant_index": 0})) for seq, hour, i, text in part]
        frame = spark.createDataFrame(bodies, queries.REQUEST_SCHEMA).coalesce(1)
        frame.write.mode("append").parquet(str(folder))
    return str(folder)


def test_a_restarted_log_keeps_each_first_request(spark, tmp_path):
    # Two files an hour, each repeating an id of the first file, and one retry within a file.
    parts = [[(0, 0, 0, "first"), (2, 0, 1, "later"), (1, 0, 1, "sooner")]]
    source, log, checkpoint = tmp_path / "in", str(tmp_path / "log"), str(tmp_path / "checkpoint")
    for i in range(1, 10):
        parts.append([(10 * i, i, 0, f"again {i}"), (10 * i + 1, i, 100 + i, f"new {i}"), (10 * i + 2, 0, 200 + i, "late")])
    for part in (parts[:5], parts[5:]):
        query = queries.log_requests(spark, write_requests(spark, source, part), log, checkpoint, max_files_per_trigger=1)
    logged = {r.id: (r.text, r.request_seq) for r in spark.read.parquet(log).collect()}
    assert len(logged) == spark.read.parquet(log).count() == 20
    assert logged[message_id(0)] == ("first", 0) and logged[message_id(1)] == ("sooner", 1)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 20


def test_a_delay_bounds_the_state(spark, tmp_path):
    parts = [[(10 * i, i, i, "on time"), (10 * i + 1, i, i, "retry")] for i in range(12)]
    source = write_requests(spark, tmp_path / "in", parts[:1])
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    for part in parts[1:]:
        query = queries.log_requests_watermarked(spark, source, log, checkpoint, "2 hours")
        write_requests(spark, tmp_path / "in", [part])
    rows = spark.read.parquet(log).collect()
    assert sorted((r.id, r.text) for r in rows) == sorted((message_id(i), "on time") for i in range(11))
    # Each id is kept for three windows; 12 ids of 12 hours would be 36 rows.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 18


class CountingModel:
    """Scores a text by its length and remembers how many it was asked for."""

    def __init__(self):
        self.asked = []

    def score_texts(self, texts, key, text):
        self.asked.append(texts.count())
        return texts.select(*key, (F.length(text) / 100.0).alias("is_bot_probability"))


def test_a_text_is_scored_once_for_all_batches(spark, tmp_path):
    parts = [[(10 * i + j, i, 10 * i + j, text) for j, text in enumerate(("same", "same", f"own {i}"))] for i in range(3)]
    source, model = write_requests(spark, tmp_path / "in", parts), CountingModel()
    store = str(tmp_path / "scores" / "1")
    queries.score_requests(spark, source, str(tmp_path / "a"), str(tmp_path / "ca"), model, 1, store=store)
    assert model.asked == [2, 1, 1]
    queries.score_requests(spark, source, str(tmp_path / "b"), str(tmp_path / "cb"), model, store=store)
    assert model.asked == [2, 1, 1, 0]
    for name in "ab":
        found = spark.read.parquet(str(tmp_path / name / "predictions"))
        assert found.count() == 9 and found.filter("scored").count() == 9
        assert {r.is_bot_probability for r in found.collect()} == {0.04, 0.05}
    queries.score_requests(spark, source, str(tmp_path / "c"), str(tmp_path / "cc"), model, store=str(tmp_path / "scores" / "2"))
    assert model.asked[-1] == 4
