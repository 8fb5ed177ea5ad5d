"""Inputs at the edge of what a job accepts; all values are made up for these tests."""

import json
from botsift.streaming.requests import validate_requests

ID = "0b0e7a54-5f0c-4d39-9c57-0d1a2b3c4d5e"


def test_ids_and_indexes_must_match_to_the_end(spark):
    good = {"text": "hi", "dialog_id": ID, "id": ID, "participant_index": 1}
    bodies = [good, good | {"id": ID + "\n"}, good | {"participant_index": "1\n"}, good | {"participant_index": "9" * 20}]
    rows = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)], "request_seq long, body string")
    assert [r.valid for r in validate_requests(rows).orderBy("request_seq").collect()] == [True, False, False, False]
