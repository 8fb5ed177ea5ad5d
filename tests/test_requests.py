import pytest

from botsift.sources.tables import read_table
from botsift.streaming import requests as rq
from botsift.streaming import requests_sql as sql

from oracle import assert_same


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_validation_matches_reference_sql(spark, scale, request):
    base = request.getfixturevalue(scale)
    df = rq.validate_requests(read_table(spark, base, "message_requests"))
    cols = ["request_seq", "valid", "error", "text", "dialog_id", "id", "participant_index"]
    assert_same(df, sql.VALIDATED_REQUESTS_SQL, base, cols)
    assert df.filter("valid = (error IS NOT NULL)").count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_message_log_matches_reference_sql(spark, scale, request):
    base = request.getfixturevalue(scale)
    log = rq.message_log(read_table(spark, base, "message_requests"))
    assert_same(log.select(*rq.LOG_COLUMNS), sql.MESSAGE_LOG_SQL, base)
    assert_same(rq.dialog_history(log), sql.DIALOG_HISTORY_SQL, base)


def test_validation_edge_cases(spark):
    good = "3f2b9c4e-1a2b-4c3d-8e9f-0a1b2c3d4e5f"
    bodies = [
        f'{{"text": "hi", "dialog_id": "{good}", "id": "{good.upper()}", "participant_index": 1}}',
        f'{{"text": "", "dialog_id": "{good}", "id": "{good}", "participant_index": "2", "x": 1}}',
        f'{{"text": null, "dialog_id": "{good}", "id": "{good}", "participant_index": 1}}',
        f'{{"text": 5, "dialog_id": "{good}", "id": "{good}", "participant_index": 1}}',
        f'{{"text": "a", "dialog_id": "{good}", "id": "{good}", "participant_index": 0.5}}',
        f'{{"text": "a", "dialog_id": "{good}", "id": "{good}"}}',
        f'{{"text": "a", "dialog_id": "{good.replace("-4c3d", "-1c3d")}", "id": "{good}", "participant_index": 1}}',
        '{"text": "a", "dialog_id": ',
        '',
        '[1, 2]',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_seq bigint, body string")
    out = {r["request_seq"]: r for r in rq.validate_requests(df).collect()}
    assert [out[i]["valid"] for i in range(len(bodies))] == [True, True] + [False] * 8
    assert out[0]["id"] == good and out[0]["participant_index"] == 1
    assert out[1]["text"] == "" and out[1]["participant_index"] == 2
    assert all(out[i]["error"] for i in range(2, len(bodies)))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_repeated_texts_match_reference_sql(spark, scale, request):
    base = request.getfixturevalue(scale)
    df = rq.repeated_texts(rq.valid_requests(read_table(spark, base, "message_requests")))
    assert_same(df, sql.REPEATED_TEXTS_SQL, base)


def test_a_body_is_parsed_once_for_all_checks_and_fields(spark):
    valid = rq.valid_requests(spark.createDataFrame([], "request_seq long, received_at timestamp, body string"))
    # Two parses tell whether a body is one JSON value and nothing else.
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2
