from botsift.streaming import requests as rq


def test_requests_are_read_once_for_all_counts(spark, tmp_path):
    # Requests made up for this test.
    rows = [("hi", "d1", "m1"), ("hi", "d1", "m1"), ("hi", None, "m2"), ("yes", "d1", "m3"), (None, "d1", "m4"), (None, "d2", "m5")]
    spark.createDataFrame(rows, "text string, dialog_id string, id string").write.parquet(f"{tmp_path}/valid")
    found = rq.repeated_texts(spark.read.parquet(f"{tmp_path}/valid"))
    assert [tuple(r) for r in found.collect()] == [("hi", 3, 2, 2)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 1
