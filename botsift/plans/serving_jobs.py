"""Serving jobs: the model serving loads, request streams and transcripts.

The model is resolved from the registry (aliases, stages, versions) and
loaded once per job: from the registry's model folder if the library saved it
there, else from the dataset's ``model_terms``.  When the resolved version has
neither, requests are still answered, with 0.0 and ``scored`` false.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY
from botsift.operators import dialogs, metrics, term_model, text as tx
from botsift.operators.models import BotModel, cut_lineage
from botsift.operators.term_model import TermModel
from botsift.plans import registry_jobs, tracking, training_jobs
from botsift.plans.registry_jobs import _exists
from botsift.session import fresh_path
from botsift.sources.tables import read_table, table_path
from botsift.streaming import queries
from botsift.streaming import requests as rq

BOT_THRESHOLD = 0.5


def load_serving_model(spark: SparkSession, base_dir: str | None, name: str | None = None,
                       appended_dir: str | None = None) -> BotModel | TermModel | None:
    """The model that ``registry_jobs.serving_model`` picks, or None when its
    version was never saved."""
    return _load_version(spark, base_dir, _chosen_version(spark, base_dir, name, appended_dir), appended_dir)


def _chosen_version(spark: SparkSession, base_dir: str | None, name: str | None, appended_dir: str | None) -> Row:
    return registry_jobs.serving_model(spark, base_dir, name, False, appended_dir).collect()[0]


def text_score_store(scores_dir: str, version: Row) -> str:
    """Where the text scores of one model version are kept: a new version starts with none."""
    return f"{scores_dir}/{version['name']}/{version['version']}"


def _load_version(spark: SparkSession, base_dir: str | None, chosen: Row, appended_dir: str | None
                  ) -> BotModel | TermModel | None:
    if appended_dir is not None:
        path = tracking.model_path(spark, chosen["name"], chosen["version"], appended_dir)
        if _exists(spark, f"{path}/meta"):
            return BotModel.load(spark, path)
    if base_dir is None or not _exists(spark, table_path(base_dir, "model_terms")):
        return None
    terms = read_table(spark, base_dir, "model_terms").filter(
        (F.col("name") == chosen["name"]) & (F.col("version") == chosen["version"]))
    return None if terms.isEmpty() else TermModel(terms)


def request_files(base_dir: str) -> str:
    """The request table as a stream source, whether it is one file or a folder of files.

    Streams refuse the plain path of a file, but not a pattern that it alone matches.
    """
    return f"{table_path(base_dir, 'message_requests')[:-1]}[t]"


def validated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rq.validate_requests(read_table(spark, base_dir, "message_requests"))


def logged_dialog_history(spark: SparkSession, base_dir: str, dialog_ids: list[str] | None = None) -> DataFrame:
    """Per dialog of the message log, its messages in arrival order."""
    return rq.dialog_history(rq.message_log(read_table(spark, base_dir, "message_requests")), dialog_ids)


def request_stream_log(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The message log written by the exact streaming query."""
    out = output_dir or fresh_path(spark, "message_log")
    queries.log_requests(spark, request_files(base_dir), f"{out}/log", f"{out}/_checkpoint")
    return spark.read.schema(queries.LOG_SCHEMA).parquet(f"{out}/log").select(*rq.LOG_COLUMNS)


def request_stream_log_watermarked(spark: SparkSession, base_dir: str, delay: str = "2 hours",
                                   output_dir: str | None = None) -> DataFrame:
    """The message log written by the bounded-state streaming query."""
    out = output_dir or fresh_path(spark, "message_log_watermarked")
    queries.log_requests_watermarked(spark, request_files(base_dir), f"{out}/log", f"{out}/_checkpoint", delay)
    return spark.read.schema(queries.LOG_SCHEMA).parquet(f"{out}/log").select(*rq.LOG_COLUMNS)


def request_stream_scores(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                          appended_dir: str | None = None, scores_dir: str | None = None) -> DataFrame:
    """Predictions of the streaming scorer over the request table.

    Jobs given the same ``scores_dir`` score a text once for each model version."""
    out = output_dir or fresh_path(spark, "serving")
    version = _chosen_version(spark, base_dir, None, appended_dir)
    queries.score_requests(spark, request_files(base_dir), out, f"{out}/_checkpoint",
                           _load_version(spark, base_dir, version, appended_dir),
                           store=text_score_store(scores_dir or f"{out}/texts", version))
    return spark.read.parquet(f"{out}/predictions").select(*queries.PREDICTION_COLUMNS)


def distinct_text_scores(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                         appended_dir: str | None = None, scores_dir: str | None = None) -> DataFrame:
    """Each distinct valid request text with its request count and bot
    probability (scored once); every valid request gets that probability,
    written to ``<output_dir>/requests``.  Texts whose score this model version
    has left in ``scores_dir`` aren't scored again."""
    out = output_dir or fresh_path(spark, "distinct_texts")
    version = _chosen_version(spark, base_dir, None, appended_dir)
    model = _load_version(spark, base_dir, version, appended_dir)
    valid = rq.valid_requests(read_table(spark, base_dir, "message_requests"))
    counts = valid.groupBy("text").agg(F.count(F.lit(1)).cast("bigint").alias("num_requests"))
    if model is None:
        scored = counts.withColumn("is_bot_probability", F.lit(0.0))
    else:
        scored = counts.withColumn("text_hash", queries.text_hash()) \
            .join(queries.kept_text_scores(model, counts, text_score_store(scores_dir or f"{out}/scores", version),
                                           uuid.uuid4().hex), "text_hash", "left").drop("text_hash")
    scored.write.mode("overwrite").parquet(f"{out}/texts")
    scored = spark.read.parquet(f"{out}/texts")
    by_hash = scored.select(queries.text_hash(), "is_bot_probability").hint("rebalance")
    valid.withColumn("text_hash", queries.text_hash()).join(by_hash, "text_hash", "left").drop("text_hash") \
         .write.mode("overwrite").parquet(f"{out}/requests")
    return scored.select("text", "num_requests", "is_bot_probability")


def transcript_scores(spark: SparkSession, base_dir: str, appended_dir: str | None = None,
                      model: BotModel | None = None) -> DataFrame:
    """Every message scored on its own text with the serving model, with its
    turn in transcript order (message number, NULL last, then position)."""
    model = model or load_serving_model(spark, base_dir, appended_dir=appended_dir)
    chat = read_table(spark, base_dir, "chat_messages").withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    msgs = dialogs.distinct_messages(chat)
    turns = dialogs.transcript_turns(msgs)
    if model is None:
        return turns.select("dialog_id", "pos", "turn", "participant_index",
                            F.lit(0.0).alias("is_bot_probability"))
    scores = queries.score_text_table(model, chat)
    return turns.withColumn("text_hash", queries.text_hash()).join(scores, "text_hash", "left").select(
        "dialog_id", "pos", "turn", "participant_index", "is_bot_probability")


def live_participant_scores(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                            appended_dir: str | None = None) -> DataFrame:
    """Each participant of the request stream, judged by everything they said."""
    out = output_dir or fresh_path(spark, "live_participants")
    model = load_serving_model(spark, base_dir, appended_dir=appended_dir)
    queries.score_live_participants(spark, request_files(base_dir), out, f"{out}/_checkpoint", model)
    return metrics.apply_threshold(queries.latest_participant_scores(spark, out), threshold=BOT_THRESHOLD)


def participant_bot_share(spark: SparkSession, base_dir: str, appended_dir: str | None = None) -> DataFrame:
    """Per participant the share of messages that look like a bot's on their own,
    beside the verdict on the whole document: the two can disagree."""
    model = load_serving_model(spark, base_dir, appended_dir=appended_dir)
    messages = dialogs.distinct_messages(read_table(spark, base_dir, "chat_messages"), columns=dialogs.TEXT_COLUMNS)
    messages = messages.withColumn("text", F.coalesce("text", F.lit("")))
    delivered = dialogs.text_messages(read_table(spark, base_dir, "chat_messages")).fillna("", "text")
    if model is None:
        judged = messages.withColumn("is_bot_probability", F.lit(0.0))
    else:
        # Scoring each text once needs no messages without repeats.
        judged = messages.select(*PARTICIPANT_KEY, queries.text_hash()).join(
            queries.score_text_table(model, delivered), "text_hash")
    counts = judged.groupBy(*PARTICIPANT_KEY).agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(F.col("is_bot_probability") >= BOT_THRESHOLD).alias("num_bot_messages"))
    dialog = Window.partitionBy("dialog_id")
    shares = counts.withColumn("bot_share", F.col("num_bot_messages") / F.col("num_messages")).withColumn(
        "dialog_bot_share", F.sum("num_bot_messages").over(dialog) / F.sum("num_messages").over(dialog))
    if model is None:
        documents = shares.withColumn("document_probability", F.lit(0.0))
    else:
        scores = model.score_terms(counts, tx.message_term_counts(delivered, copies=True)).withColumnRenamed("is_bot_probability", "document_probability")
        documents = shares.join(scores, PARTICIPANT_KEY)
    return metrics.apply_threshold(documents, "document_probability", BOT_THRESHOLD, "document_is_bot")


def explained_verdicts(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For each participant the ``k`` words or word pairs that weigh most in the serving
    model's verdict on their document, for people who check it."""
    model = _load_version(spark, base_dir, _chosen_version(spark, base_dir, None, None), None)
    if model is None:
        return spark.createDataFrame([], "dialog_id string, participant_index bigint, rank bigint, term string, "
                                         "contribution double")
    messages = dialogs.text_messages(read_table(spark, base_dir, "chat_messages"))
    return model.strongest_terms(tx.message_term_counts(messages, copies=True), k)


def serving_traffic_report(spark: SparkSession, base_dir: str, appended_dir: str | None = None) -> DataFrame:
    """Per UTC day: requests, rejects, repeats, messages judged to be from bots,
    and the share of their words that the serving model knows."""
    def day(time: str) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86400)).cast("int")).alias("day")

    model = load_serving_model(spark, base_dir, appended_dir=appended_dir)
    requests = read_table(spark, base_dir, "message_requests")
    totals = rq.parse_requests(requests).groupBy(day("received_at")).agg(
        F.count(F.lit(1)).alias("num_requests"), F.count_if(~F.col("valid")).alias("num_invalid"))
    messages = cut_lineage(rq.message_log(requests).select(day("created_at"), "text", queries.text_hash()))
    if model is None:
        words = messages.select("text_hash", F.size(tx.tokens(F.col("text"))).alias("num_words"),
                                F.lit(0).alias("num_known_words")).distinct()
        judged = messages.withColumn("is_bot_probability", F.lit(0.0))
    else:
        words = model.known_words(queries.distinct_texts(messages), ["text_hash"])
        judged = messages.join(queries.score_text_table(model, messages), "text_hash")
    daily = judged.join(words, "text_hash", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(F.col("is_bot_probability") >= BOT_THRESHOLD).alias("num_bot_messages"),
        F.avg("is_bot_probability").alias("avg_bot_probability"),
        F.try_divide(F.sum("num_known_words"), F.sum("num_words")).cast("double").alias("known_word_share"))
    num_messages = F.coalesce("num_messages", F.lit(0))
    return totals.join(daily, "day", "left").select(
        "day", "num_requests", "num_invalid",
        (F.col("num_requests") - F.col("num_invalid") - num_messages).alias("num_repeats"),
        num_messages.alias("num_messages"), F.coalesce("num_bot_messages", F.lit(0)).alias("num_bot_messages"),
        "avg_bot_probability", "known_word_share")


def live_model_comparison(spark: SparkSession, base_dir: str, appended_dir: str | None = None) -> DataFrame:
    """Every version that an alias points at, judged on the same labelled
    participants: recorded losses come from different validation sets."""
    live = registry_jobs.aliases_in_force(spark, base_dir, appended_dir).filter("version_exists") \
        .select("name", "alias", "version")
    versions = sorted({(r["name"], r["version"]) for r in live.collect()})
    table = training_jobs.prepare_training_table(spark, base_dir)
    labels = cut_lineage(training_jobs.training_labels(table))
    num_dialogs = labels.count()
    if not versions or not num_dialogs:
        versions, live = versions or [("", 0)], live.limit(0)
    scored = cut_lineage(term_model.score_with_each(labels, table.doc_terms, read_table(spark, base_dir, "model_terms"),
                                                    versions))
    places = spark.createDataFrame([(i, n, v) for i, (n, v) in enumerate(versions)],
                                   "model int, name string, version bigint")
    judged = metrics.evaluate(scored, "model", "is_bot", "is_bot_probability").join(places, "model").drop(
        "model", "num_dialogs")
    recorded = registry_jobs.model_version_lineage(spark, base_dir, appended_dir).select(
        "name", "version", F.col("val_logloss").alias("recorded_logloss"))
    return live.join(judged, ["name", "version"], "left").join(recorded, ["name", "version"], "left").select(
        "name", "alias", "version", F.lit(num_dialogs).cast("bigint").alias("num_dialogs"),
        "logloss", "accuracy", "roc_auc", "f1", "recorded_logloss")


def retrain_and_serve(spark: SparkSession, base_dir: str, appended_dir: str | None = None) -> DataFrame:
    """Sweep, promote, resolve and score the test index over one registry.

    The registry folder starts empty.  Returns one row per model version with its
    run, loss and alias, and whether it is the one that serves; the test scores
    are written as ``submission.csv`` in the registry folder.
    """
    appended_dir = appended_dir or registry_jobs.registry_dir(spark)
    training_jobs.experiment_sweep(spark, base_dir, appended_dir=appended_dir, registry_base=None)
    registry_jobs.promote_champions(spark, None, appended_dir=appended_dir)
    serving = registry_jobs.serving_model(spark, None, appended_dir=appended_dir)
    model = load_serving_model(spark, None, appended_dir=appended_dir)
    training_jobs.submit_test_index(spark, base_dir, model, f"{appended_dir}/submission.csv")
    versions = registry_jobs.model_version_lineage(spark, None, appended_dir)
    return versions.join(serving.select("name", "version", F.lit(True).alias("serving")), ["name", "version"], "left") \
        .select("name", "version", "run_name", "val_logloss", F.get("aliases", F.lit(0)).alias("alias"),
                F.coalesce("serving", F.lit(False)).alias("serving"))


def repeated_request_texts(spark: SparkSession, base_dir: str, min_dialogs: int = 2) -> DataFrame:
    """Valid request texts sent in at least ``min_dialogs`` dialogs."""
    return rq.repeated_texts(rq.valid_requests(read_table(spark, base_dir, "message_requests")), min_dialogs)
