import glob
import shutil

import pytest
from pyspark.sql import functions as F

from botsift.operators import models
from botsift.plans import training_jobs
from botsift.sources.tables import read_table
from botsift.streaming import queries
from botsift.streaming import requests as rq


@pytest.fixture(scope="module")
def fitted(spark, odd):
    table = training_jobs.prepare_training_table(spark, odd)
    labels = training_jobs.training_labels(table)
    return table, labels, models.fit_bot_model(table.doc_terms, labels, "logreg")


def test_saved_model_scores_the_same(spark, fitted, tmp_path):
    table, labels, model = fitted
    before = model.score_terms(labels, table.doc_terms)
    loaded = models.BotModel.load(spark, model.save(str(tmp_path / "m")))
    after = loaded.score_terms(labels, table.doc_terms)
    joined = before.join(after.withColumnRenamed("is_bot_probability", "p2"), ["dialog_id", "participant_index"])
    assert joined.count() == labels.count()
    assert joined.filter(F.abs(F.col("is_bot_probability") - F.col("p2")) > 1e-12).count() == 0


def test_document_and_text_scoring_agree(spark, fitted, odd):
    table, labels, model = fitted
    from botsift.plans import dialog_jobs
    docs = dialog_jobs.labelled_documents(spark, odd).select("dialog_id", "participant_index", "text_concat")
    by_text = model.score_texts(docs, ["dialog_id", "participant_index"], "text_concat")
    by_terms = model.score_terms(labels, table.doc_terms)
    joined = by_text.join(by_terms.withColumnRenamed("is_bot_probability", "p2"), ["dialog_id", "participant_index"])
    assert joined.filter(F.abs(F.col("is_bot_probability") - F.col("p2")) > 1e-9).count() == 0
    assert joined.filter((F.col("p2") < 0) | (F.col("p2") > 1)).count() == 0


def test_unknown_model_class_is_rejected(spark, fitted):
    table, labels, _ = fitted
    with pytest.raises(ValueError):
        models.fit_bot_model(table.doc_terms, labels, "knn")




def _stream_source(spark, base, tmp_path):
    # The request table written as several files so the stream sees several micro-batches.
    reqs = read_table(spark, base, "message_requests")
    src = tmp_path / "src"
    bounds = reqs.agg(F.max("request_seq")).collect()[0][0] + 1
    for i in range(3):
        lo, hi = i * bounds // 3, (i + 1) * bounds // 3
        reqs.filter((F.col("request_seq") >= lo) & (F.col("request_seq") < hi)).coalesce(1) \
            .write.mode("overwrite").parquet(str(tmp_path / f"part{i}"))
        for f in glob.glob(str(tmp_path / f"part{i}" / "*.parquet")):
            src.mkdir(exist_ok=True)
            shutil.copy(f, src / f"requests-{i}.parquet")
    return str(src)


def test_stream_log_equals_batch_and_survives_restart(spark, odd, tmp_path):
    src = _stream_source(spark, odd, tmp_path)
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    queries.log_requests(spark, src, out, ckpt, max_files_per_trigger=1)
    queries.log_requests(spark, src, out, ckpt, max_files_per_trigger=1)
    streamed = spark.read.parquet(out).select(*rq.LOG_COLUMNS)
    batch = rq.message_log(read_table(spark, odd, "message_requests")).select(*rq.LOG_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_watermarked_log_with_long_delay_equals_exact(spark, odd, tmp_path):
    src = _stream_source(spark, odd, tmp_path)
    out, ckpt = str(tmp_path / "wlog"), str(tmp_path / "wckpt")
    queries.log_requests_watermarked(spark, src, out, ckpt, "366 days", max_files_per_trigger=1)
    streamed = spark.read.schema(queries.LOG_SCHEMA).parquet(out).select(*rq.LOG_COLUMNS)
    batch = rq.message_log(read_table(spark, odd, "message_requests")).select(*rq.LOG_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_scoring_stream_without_model_marks_rows_unscored(spark, odd, tmp_path):
    src = _stream_source(spark, odd, tmp_path)
    out = str(tmp_path / "scores")
    queries.score_requests(spark, src, out, str(tmp_path / "sckpt"), model=None, max_files_per_trigger=1)
    preds = spark.read.parquet(f"{out}/predictions")
    valid = rq.valid_requests(read_table(spark, odd, "message_requests")).count()
    assert preds.count() == valid
    assert preds.filter(F.col("scored") | (F.col("is_bot_probability") != 0.0)).count() == 0
    invalid = spark.read.parquet(f"{out}/quarantine")
    assert invalid.count() + valid == read_table(spark, odd, "message_requests").count()
    assert invalid.filter(F.col("reason").isNull()).count() == 0


def test_scoring_stream_with_model(spark, fitted, odd, tmp_path):
    _, _, model = fitted
    src = _stream_source(spark, odd, tmp_path)
    out = str(tmp_path / "scores")
    queries.score_requests(spark, src, out, str(tmp_path / "sckpt"), model=model, max_files_per_trigger=1)
    preds = spark.read.parquet(f"{out}/predictions")
    assert preds.filter(~F.col("scored")).count() == 0
    assert preds.select("request_seq").distinct().count() == preds.count()
    assert preds.filter(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4")).count() == 0


def test_kernel_model_separates_what_a_linear_model_cannot(spark):
    # Made-up documents in an XOR pattern over four terms: {aa, bb} and
    # {cc, dd} are bots, {aa, cc} and {bb, dd} are human.  Summing the two bot
    # inequalities of any linear model contradicts summing the two human
    # ones, so no linear function of the TF-IDF weights separates them.
    rows, labels = [], []
    shapes = [(["aa", "bb"], 1), (["cc", "dd"], 1), (["aa", "cc"], 0), (["bb", "dd"], 0)]
    for i in range(40):
        for k, (words, bot) in enumerate(shapes):
            doc = f"d{i}-{k}"
            for w in words:
                rows.append((doc, 0, w, 1))
            labels.append((doc, 0, bot))
    terms = spark.createDataFrame(rows, "dialog_id string, participant_index bigint, term string, count bigint")
    labels = spark.createDataFrame(labels, "dialog_id string, participant_index bigint, is_bot bigint")

    def accuracy(kind):
        model = models.fit_bot_model(terms, labels, kind, c=100.0)
        scored = model.score_terms(labels, terms).join(labels, ["dialog_id", "participant_index"])
        return scored.select(F.avg(((F.col("is_bot_probability") >= 0.5).cast("int") == F.col("is_bot"))
                                   .cast("double"))).collect()[0][0]

    assert accuracy("svc") == 1.0
    assert accuracy("logreg") <= 0.75


@pytest.mark.parametrize("kind", ["logreg", "svc"])
def test_equal_texts_get_identical_probabilities(spark, fitted, odd, kind):
    table, labels, logreg = fitted
    model = logreg if kind == "logreg" else models.fit_bot_model(table.doc_terms, labels, "svc")
    texts = read_table(spark, odd, "chat_messages").filter(F.col("text").isNotNull()).select("text").limit(200)
    copies = texts.withColumn("copy", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))) \
        .withColumn("key", F.monotonically_increasing_id()).repartition(7)
    scored = model.score_texts(copies, ["key"], "text").join(copies, "key")
    spread = scored.groupBy("text").agg(F.count_distinct("is_bot_probability").alias("n"))
    assert spread.filter(F.col("n") != 1).count() == 0


def test_logs_start_over_a_folder_left_by_a_stopped_batch(spark, odd, tmp_path):
    src = _stream_source(spark, odd, tmp_path)
    ids = rq.message_log(read_table(spark, odd, "message_requests")).select("id")
    for name, write in (("exact", queries.log_requests), ("bounded", queries.log_requests_watermarked)):
        out = tmp_path / name
        (out / "batch=0" / "_temporary").mkdir(parents=True)
        write(spark, src, str(out), str(tmp_path / f"{name}-checkpoint"), max_files_per_trigger=1)
        logged = spark.read.schema(queries.LOG_SCHEMA).parquet(str(out)).select("id")
        assert logged.distinct().exceptAll(ids).count() == 0
        assert ids.exceptAll(logged).count() == 0
