"""Structured Streaming queries over serving requests.

Requests arrive as Parquet files of (request_seq, received_at, body).  Each
query runs with a checkpoint location, so a stopped query restarts where it
left off.  Micro-batch sinks write each batch into its own folder
``batch=<id>`` with overwrite, so a batch replayed after a failure replaces
its earlier attempt instead of adding to it.

* ``log_requests`` keeps the first arrival of every message id exactly.  The ids
  seen so far are in Spark's state store (on disk, by RocksDB), so a batch never
  reads what earlier ones have logged.
* ``log_requests_watermarked`` forgets ids after a delay of event time, which
  bounds the state.  A request later than that can be missing, and a repeat later
  than that can be logged again.
* ``score_requests`` validates, quarantines and scores every request with a
  model resolved and loaded once when the query starts.  Scores are kept by text,
  so a text that came in an earlier batch isn't scored again.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY
from botsift.plans.registry_jobs import _exists
from botsift.streaming import requests as rq

log = logging.getLogger(__name__)

REQUEST_SCHEMA = "request_seq bigint, received_at timestamp, body string"
LOG_SCHEMA = "id string, text string, dialog_id string, participant_index bigint, created_at timestamp, request_seq bigint"
#: Length of the windows that a delay bounds the message log's state with, in delays.
WINDOW_DELAYS = 3
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PREDICTION_COLUMNS = ["request_seq", "id", "message_id", "dialog_id", "participant_index",
                      "is_bot_probability", "scored"]


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   file_pattern: str | None = None) -> DataFrame:
    """Requests read as a stream from the folder ``source``; with
    ``file_pattern`` only matching file names are picked up."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    # With the schema given, a folder that a stopped batch left without any file reads as no rows.
    return spark.read.schema(f"{LOG_SCHEMA}, batch bigint").parquet(path).filter(F.col("batch") < batch_id)


# ---- message log ------------------------------------------------------------
def _first_requests(requests: DataFrame, delay: str | None) -> DataFrame:
    """The request of smallest request_seq of each id so far, kept by Spark's state store.

    ``first_seen`` and ``last_seen`` are the times of the first and the latest batch with the id.
    With a ``delay``, ids are kept apart by windows of three delays that begin a delay after each
    other, and a window's ids are forgotten once it is a delay behind the newest request.
    """
    first = F.min_by(F.struct("text", "dialog_id", "participant_index", F.col("received_at").alias("created_at"),
                              "request_seq"), "request_seq").alias("first")
    seen = [F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")]
    valid = rq.valid_requests(requests).withColumn("batch_time", F.current_timestamp())
    if delay is None:
        return valid.groupBy("id").agg(first, *seen)
    span = requests.sparkSession.sql(f"SELECT unix_micros(timestamp_seconds(0) + INTERVAL {delay})").collect()[0][0]
    window = F.window("received_at", f"{WINDOW_DELAYS * span} microseconds", f"{span} microseconds")
    return valid.withWatermark("received_at", delay).groupBy("id", window).agg(first, *seen)


def _new_requests(seen: DataFrame, delay: str | None) -> DataFrame:
    """Log rows of the ids that no earlier batch had, from one batch's rows of ``_first_requests``."""
    new = seen.filter(F.col("first_seen") == F.col("last_seen"))
    if delay is not None:
        # Requests up to two delays apart share a window, so a request that is first in all of its windows is new.
        new = new.groupBy("id", "first").agg(F.count(F.lit(1)).alias("windows")).filter(F.col("windows") == WINDOW_DELAYS)
        new = new.groupBy("id").agg(F.min_by("first", "first.request_seq").alias("first"))
    return new.select("id", "first.*")


def log_requests(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 file_pattern: str | None = None, delay: str | None = None):
    """Append valid requests to the message log at ``log_path``, keeping the
    first arrival (smallest request_seq) of each lower-cased id.

    Every id is remembered, unless a ``delay`` (such as "2 hours") bounds the state: then a
    request further behind the newest one can be missing, and one whose id first came longer
    ago can be logged again.  Either way a batch costs what its own requests cost.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _new_requests(batch, delay).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    first = _first_requests(request_stream(spark, source, max_files_per_trigger, file_pattern), delay)
    before = spark.conf.get(STATE_STORE_SETTING, None)
    spark.conf.set(STATE_STORE_SETTING, STATE_STORE)
    try:
        return _run(first.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, available_now)
    finally:
        spark.conf.unset(STATE_STORE_SETTING) if before is None else spark.conf.set(STATE_STORE_SETTING, before)


def log_requests_watermarked(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                             delay: str = "2 hours", max_files_per_trigger: int | None = None,
                             available_now: bool = True, file_pattern: str | None = None):
    """Message log with bounded state: see ``delay`` in ``log_requests``."""
    return log_requests(spark, source, log_path, checkpoint, max_files_per_trigger, available_now, file_pattern, delay)


# ---- participants -----------------------------------------------------------
PARTICIPANT_SCORE_SCHEMA = ("dialog_id string, participant_index bigint, num_messages bigint, "
                            "last_message_at timestamp, is_bot_probability double, batch bigint")


def participant_scores(log_rows: DataFrame, model) -> DataFrame:
    """Each participant of the message log judged by all their messages, in
    arrival order; 0.0 without a model."""
    keys = log_rows.groupBy(*PARTICIPANT_KEY).agg(F.count(F.lit(1)).alias("num_messages"),
                                                  F.max("created_at").alias("last_message_at"))
    if model is None:
        return keys.withColumn("is_bot_probability", F.lit(0.0))
    hour = F.floor(F.unix_seconds("created_at") / F.lit(rq.HISTORY_SLICE_SECONDS))
    scores = model.score_messages(keys, log_rows, order=F.struct("created_at", "request_seq"), chunk=hour)
    return keys.join(scores, PARTICIPANT_KEY)


def score_live_participants(spark: SparkSession, source: str, output_dir: str, checkpoint: str, model=None,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            file_pattern: str | None = None):
    """Log a request stream and score again every participant with new messages.

    Writes ``<output_dir>/log`` and ``<output_dir>/participants``, one folder per
    micro-batch.  ``latest_participant_scores`` reads the scores now in force.
    """
    log_path = f"{output_dir}/log"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = rq.message_log(batch)
        earlier = _earlier_batches(session, log_path, batch_id)
        if earlier is not None:
            new = new.join(earlier.select("id"), "id", "left_anti")
        new.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        logged = session.read.schema(f"{LOG_SCHEMA}, batch bigint").parquet(log_path)
        logged = logged.filter(F.col("batch") <= batch_id)
        changed = logged.filter(F.col("batch") == batch_id).select(*PARTICIPANT_KEY).distinct()
        participant_scores(logged.join(changed, PARTICIPANT_KEY, "left_semi"), model) \
            .write.mode("overwrite").parquet(f"{output_dir}/participants/batch={batch_id}")

    stream = request_stream(spark, source, max_files_per_trigger, file_pattern)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def latest_participant_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest score of each participant."""
    rows = spark.read.schema(PARTICIPANT_SCORE_SCHEMA).parquet(f"{output_dir}/participants")
    values = [c for c in rows.columns if c not in (*PARTICIPANT_KEY, "batch")]
    newest = rows.groupBy(*PARTICIPANT_KEY).agg(F.max_by(F.struct(*values), "batch").alias("_r"))
    return newest.select(*PARTICIPANT_KEY, "_r.*")


# ---- scoring ----------------------------------------------------------------
def text_hash(text: str = "text") -> Column:
    """A short key for a text of any length; equal for equal texts only."""
    return F.sha2(F.col(text), 256).alias("text_hash")


def distinct_texts(texts: DataFrame) -> DataFrame:
    """(text_hash, text) of each distinct text, grouped by the hash as its terms will be."""
    return texts.groupBy(text_hash()).agg(F.first("text").alias("text"))


def score_text_table(model, texts: DataFrame) -> DataFrame:
    """(text_hash, is_bot_probability) for each distinct text, scored once.

    Terms are grouped by the hash, so they never carry the text they are from.  The result is
    rebalanced: only where both sides of a join are shuffled does adaptive execution split a
    text that very many messages repeat.
    """
    return model.score_texts(distinct_texts(texts), ["text_hash"], "text").hint("rebalance")


TEXT_SCORE_SCHEMA = "text_hash string, is_bot_probability double"


def kept_text_scores(model, texts: DataFrame, store: str, batch: str) -> DataFrame:
    """As ``score_text_table``, but scoring only texts that no other batch has left in ``store``.

    ``store`` is a folder of one model version's scores.  The scores of new texts are written to
    its part ``batch``, which a repeated attempt replaces.
    """
    spark = texts.sparkSession
    wanted = distinct_texts(texts)
    if _exists(spark, store):
        others = spark.read.schema(f"{TEXT_SCORE_SCHEMA}, batch string").parquet(store).filter(F.col("batch") != batch)
        wanted = wanted.join(others, "text_hash", "left_anti")
    model.score_texts(wanted, ["text_hash"], "text").write.mode("overwrite").parquet(f"{store}/batch={batch}")
    # Jobs that run at the same time may both have scored a text; their scores are equal.
    return spark.read.schema(TEXT_SCORE_SCHEMA).parquet(store).groupBy("text_hash").agg(
        F.max("is_bot_probability").alias("is_bot_probability")).hint("rebalance")


def predictions(parsed_valid: DataFrame, model, store: str | None = None, batch: str = "0") -> DataFrame:
    """One prediction per valid request; 0.0 and ``scored`` false without a model.

    Each distinct text is scored once, and with a ``store`` only if no earlier batch did."""
    base = parsed_valid.select("request_seq", F.expr("uuid()").alias("id"), F.col("id").alias("message_id"),
                               "dialog_id", "participant_index", "text", text_hash())
    if model is None:
        return base.select(*PREDICTION_COLUMNS[:5], F.lit(0.0).alias("is_bot_probability"),
                           F.lit(False).alias("scored"))
    scores = score_text_table(model, base) if store is None else kept_text_scores(model, base, store, batch)
    return base.join(scores, "text_hash", "left").select(
        *PREDICTION_COLUMNS[:5],
        F.coalesce(F.col("is_bot_probability"), F.lit(0.0)).alias("is_bot_probability"),
        F.col("is_bot_probability").isNotNull().alias("scored"))


def score_requests(spark: SparkSession, source: str, output_dir: str, checkpoint: str, model=None,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   file_pattern: str | None = None, store: str | None = None):
    """Validate and score a request stream.

    Writes ``<output_dir>/predictions`` and ``<output_dir>/quarantine``
    (request_seq, reason), one folder per micro-batch.  ``model`` is loaded
    once by the caller; if scoring a batch fails its rows get 0.0 and
    ``scored`` false.  ``store`` is the folder of this model version's text scores
    (default: ``<output_dir>/texts``); queries that share it score a text once.
    """
    own = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = rq.parse_requests(batch).persist()
        try:
            parsed.filter(~F.col("valid")).select("request_seq", F.col("error").alias("reason")) \
                  .write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")
            valid = parsed.filter(F.col("valid"))
            target = f"{output_dir}/predictions/batch={batch_id}"
            try:
                predictions(valid, model, store or f"{output_dir}/texts", f"{own}-{batch_id}").write.mode("overwrite").parquet(target)
            except Exception as exc:
                log.warning("scoring batch %s failed, writing unscored rows: %s", batch_id, exc)
                predictions(valid, None).write.mode("overwrite").parquet(target)
        finally:
            parsed.unpersist()

    stream = request_stream(spark, source, max_files_per_trigger, file_pattern)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)
