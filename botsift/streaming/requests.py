"""Serving requests: validation, the message log and dialog histories.

Every function here works on a batch DataFrame or on a streaming one; the
streaming queries in ``botsift.streaming.queries`` call them per
micro-batch.  JSON bodies are parsed once into a VARIANT, so type checks
(string vs number vs null) are exact and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions.columns import UUID_V4_PATTERN, json_value

# An integer written as a JSON string: optional sign, then digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An integer JSON number token (no fraction, no exponent).
INTEGER_TOKEN = r"^-?[0-9]+\z"

_INT_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``, ``error`` and the parsed fields of each request body.

    Valid: a JSON object, with nothing behind it, whose ``text`` is a JSON string, whose ``id`` and
    ``dialog_id`` are strings holding a version-4 UUID (any case) and whose
    ``participant_index`` is a JSON integer or a string holding one, within bigint.  Valid
    rows carry text unchanged, ids in lower case and the index as bigint;
    invalid rows carry NULLs and the first failed check in ``error``.
    """
    def checked(v: Column) -> Column:
        def kind(path: str) -> Column:
            return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

        def as_string(path: str) -> Column:
            return F.try_variant_get(v, path, "string")

        pi_kind = kind("$.participant_index")
        pi_text = as_string("$.participant_index")
        pi_raw = F.get_json_object(F.col(body), "$.participant_index")
        pi_ok = (
            (pi_kind.isin(*_INT_VARIANT_TYPES) | pi_kind.startswith("DECIMAL"))
            & F.coalesce(pi_raw.rlike(INTEGER_TOKEN), F.lit(False))
        ) | ((pi_kind == "STRING") & F.coalesce(pi_text.rlike(INTEGER_TEXT), F.lit(False)))
        index = pi_text.try_cast("decimal(38,0)").try_cast("bigint")
        pi_ok = pi_ok & index.isNotNull()
        id_ok = (kind("$.id") == "STRING") & F.coalesce(as_string("$.id").rlike(UUID_V4_PATTERN), F.lit(False))
        dialog_ok = (kind("$.dialog_id") == "STRING") & \
            F.coalesce(as_string("$.dialog_id").rlike(UUID_V4_PATTERN), F.lit(False))
        error = (F.when(v.isNull(), F.lit("body is not valid JSON"))
                  .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("body is not a JSON object"))
                  .when(F.coalesce(kind("$.text"), F.lit("")) != "STRING", F.lit("text is missing or not a string"))
                  .when(~F.coalesce(dialog_ok, F.lit(False)), F.lit("dialog_id is not a version-4 UUID"))
                  .when(~F.coalesce(id_ok, F.lit(False)), F.lit("id is not a version-4 UUID"))
                  .when(~F.coalesce(pi_ok, F.lit(False)), F.lit("participant_index is not an integer")))
        return F.struct(error.alias("_error"), as_string("$.text").alias("_text"), as_string("$.dialog_id").alias("_dialog"),
                        as_string("$.id").alias("_id"), index.alias("_index"))

    # As a lambda's variable the parsed body serves all checks, and a filter on what inline
    # gives isn't moved below it, where the body would be parsed again.
    df = requests.select(*requests.columns, F.inline_outer(F.transform(F.array(json_value(F.col(body))), checked)))
    valid = F.col("_error").isNull()
    return df.select(
        *requests.columns, valid.alias("valid"), F.col("_error").alias("error"),
        F.when(valid, F.col("_text")).alias("text"),
        F.when(valid, F.lower("_dialog")).alias("dialog_id"),
        F.when(valid, F.lower("_id")).alias("id"),
        F.when(valid, F.col("_index")).alias("participant_index"),
    )


def validate_requests(message_requests: DataFrame) -> DataFrame:
    """One row per request with its validity, reason and parsed fields."""
    return parse_requests(message_requests).select(
        "request_seq", "valid", "error", "text", "dialog_id", "id", "participant_index")


def valid_requests(message_requests: DataFrame) -> DataFrame:
    return parse_requests(message_requests).filter(F.col("valid")).select(
        "request_seq", "received_at", "text", "dialog_id", "id", "participant_index")


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per message id: the request with the smallest request_seq.

    ``min_by`` is aggregated map-side first, so retries of one id collapse
    before the shuffle.
    """
    first = valid.groupBy("id").agg(F.min_by(
        F.struct("text", "dialog_id", "participant_index", "received_at", "request_seq"),
        F.col("request_seq")).alias("_r"))
    return first.select(
        "id", F.col("_r.text").alias("text"), F.col("_r.dialog_id").alias("dialog_id"),
        F.col("_r.participant_index").alias("participant_index"),
        F.col("_r.received_at").alias("created_at"), F.col("_r.request_seq").alias("request_seq"))


def message_log(message_requests: DataFrame) -> DataFrame:
    """The message log of a batch of requests: first valid arrival per id."""
    return first_arrivals(valid_requests(message_requests))


LOG_COLUMNS = ["id", "text", "dialog_id", "participant_index", "created_at"]

# Width of the time slices that dialog histories are first assembled in.
HISTORY_SLICE_SECONDS = 3600


def dialog_history(log: DataFrame, dialog_ids: list[str] | None = None) -> DataFrame:
    """Per dialog its logged messages as (text, participant_index) in
    arrival order (created_at, then request_seq).

    Histories are assembled in two levels: each hour of a dialog is sorted
    on its own, then the hourly slices are concatenated in order, so a
    dialog that floods the log is not sorted in one task.
    """
    if dialog_ids is not None:
        log = log.filter(F.col("dialog_id").isin([d.lower() for d in dialog_ids]))
    seq = F.col("request_seq") if "request_seq" in log.columns else F.lit(0).cast("bigint")
    slice_ = F.floor(F.unix_seconds(F.col("created_at")) / F.lit(HISTORY_SLICE_SECONDS)).alias("_slice")
    entry = F.struct(F.col("created_at").alias("a"), seq.alias("b"),
                     F.struct("text", "participant_index").alias("m"))
    level1 = log.groupBy("dialog_id", slice_).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e.getField("m")).alias("_msgs"),
        F.count(F.lit(1)).alias("_n"))
    level2 = level1.groupBy("dialog_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(F.col("_slice").alias("s"),
                                                                    F.col("_msgs").alias("m")))),
                              lambda e: e.getField("m"))).alias("history"),
        F.sum("_n").cast("bigint").alias("num_messages"))
    return level2.select("dialog_id", "num_messages", "history")


def repeated_texts(valid: DataFrame, min_dialogs: int = 2) -> DataFrame:
    """Texts sent in at least ``min_dialogs`` dialogs: a bot signal, since
    bots repeat a fixed set of texts across conversations.

    One row per such text with its request count, distinct dialogs and
    distinct message ids.  All are counted in one aggregation, so each body is
    parsed once; repeats of a text in one dialog are reduced before they are shuffled.
    """
    # A struct is never null, so a missing id counts as one value.
    return valid.filter(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_requests"),
        F.count_distinct(F.struct("dialog_id")).alias("num_dialogs"),
        F.count_distinct(F.struct("id")).alias("num_ids")).filter(F.col("num_dialogs") >= min_dialogs)
