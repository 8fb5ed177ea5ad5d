"""Per-dialog features and the one-row corpus report.

Messages are totalled per participant before they meet the labels.  Partial
aggregation runs map-side, so a participant with a large share of all
messages reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY, safe_corr
from botsift.operators.dialogs import clean_labels, distinct_messages

# Characters whose presence marks a message as punctuated: comma, full stop.
DEFAULT_PUNCTUATION = "[,.]"

REPORT_COLUMNS = ["num_dialogs", "num_bot_dialogs", "num_human_dialogs", "avg_dialog_length",
                  "avg_text_length", "avg_num_messages", "punctuation_is_bot_corr"]


def dialog_features(messages: DataFrame, labels: DataFrame, pattern: str = DEFAULT_PUNCTUATION,
                    null_text: str = "count") -> DataFrame:
    """Per dialog, over the messages of labelled participants: total and mean
    text length (code points, non-null texts), share of messages matching
    ``pattern`` (NULL text counts as no match), message count and the largest
    ``is_bot``.  ``labels`` has one row per participant.

    ``null_text="skip"`` drops messages with NULL text first, so counts and
    shares are over non-null texts only.
    """
    if null_text == "skip":
        messages = messages.filter(F.col("text").isNotNull())
    elif null_text != "count":
        raise ValueError(f"null_text must be 'count' or 'skip', not {null_text!r}")
    speakers = messages.groupBy(*PARTICIPANT_KEY).agg(
        F.sum(F.length("text")).alias("_chars"),
        F.count("text").alias("_texts"),
        F.count_if(F.col("text").rlike(pattern)).alias("_punctuated"),
        F.count(F.lit(1)).alias("_messages"))
    return speakers.join(labels.select(*PARTICIPANT_KEY, "is_bot"), PARTICIPANT_KEY).groupBy("dialog_id").agg(
        F.sum("_chars").cast("bigint").alias("num_chars"),
        F.try_divide(F.sum("_chars"), F.sum("_texts")).alias("mean_chars"),
        (F.sum("_punctuated") / F.sum("_messages")).alias("mean_punct"),
        F.sum("_messages").cast("bigint").alias("num_messages"),
        F.max("is_bot").cast("bigint").alias("has_bot"))


def filter_long_dialogs(features: DataFrame, more_than: int = 5) -> DataFrame:
    """Dialogs with strictly more than ``more_than`` messages."""
    return features.filter(F.col("num_messages") > more_than)


def corpus_summary(features: DataFrame) -> DataFrame:
    """One row over the per-dialog features: counts, means and the Pearson
    correlation of punctuation share with the bot flag (NULL when either is
    constant).  With no dialogs the counts are 0 and the rest NULL."""
    return features.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_dialogs"),
        F.count_if(F.col("has_bot") == 1).cast("bigint").alias("num_bot_dialogs"),
        F.count_if(F.col("has_bot") == 0).cast("bigint").alias("num_human_dialogs"),
        F.avg("num_chars").alias("avg_dialog_length"),
        F.avg("mean_chars").alias("avg_text_length"),
        F.avg("num_messages").alias("avg_num_messages"),
        safe_corr(F.col("mean_punct"), F.col("has_bot").cast("double")).alias("punctuation_is_bot_corr"),
    )


def analyze_dialogs(chat_messages: DataFrame, participant_labels: DataFrame,
                    pattern: str = DEFAULT_PUNCTUATION, null_text: str = "count",
                    more_than: int = 5) -> DataFrame:
    """The corpus report: distinct train messages -> per-dialog features ->
    long dialogs -> one summary row."""
    msgs = distinct_messages(chat_messages, "train", ["dialog_id", "pos", "participant_index", "text"])
    features = dialog_features(msgs, clean_labels(participant_labels), pattern, null_text)
    return corpus_summary(filter_long_dialogs(features, more_than))
