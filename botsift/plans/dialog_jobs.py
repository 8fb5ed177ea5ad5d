"""Jobs over a dataset folder: cleaned tables, documents and the corpus report.

Each job takes the session and the folder holding the dataset's Parquet
tables and returns a DataFrame; jobs that publish results also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.operators import analysis, dialogs
from botsift.session import fresh_path
from botsift.sources.sinks import write_object_store, write_parquet
from botsift.sources.tables import read_table


def normalized_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, defaulted chat messages without repeated deliveries."""
    return dialogs.normalize_messages(read_table(spark, base_dir, "chat_messages"))


def cleaned_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One crowd-label row per participant; disagreeing participants removed."""
    return dialogs.clean_labels(read_table(spark, base_dir, "participant_labels"))


def agreed_labels(spark: SparkSession, base_dir: str, num_estimates: int = 1,
                  consent_threshold: float = 0.8) -> DataFrame:
    """Clean labels with enough annotator votes and agreement."""
    return dialogs.consensus_filter(cleaned_labels(spark, base_dir), num_estimates, consent_threshold)


def labelled_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train messages with their participant's bot label."""
    return dialogs.labelled_training_messages(read_table(spark, base_dir, "chat_messages"),
                                              read_table(spark, base_dir, "participant_labels"))


def dialog_feature_table(spark: SparkSession, base_dir: str, pattern: str = analysis.DEFAULT_PUNCTUATION) -> DataFrame:
    """Per labelled training dialog: lengths, punctuation share, size, bot flag."""
    messages = dialogs.distinct_messages(read_table(spark, base_dir, "chat_messages"), "train",
                                         ["dialog_id", "pos", "participant_index", "text"])
    return analysis.dialog_features(messages, cleaned_labels(spark, base_dir), pattern)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participant documents of all splits."""
    return dialogs.participant_documents(dialogs.distinct_messages(read_table(spark, base_dir, "chat_messages"),
                                                                   columns=dialogs.TEXT_COLUMNS))


def labelled_documents(spark: SparkSession, base_dir: str, num_estimates: int = 1,
                       consent_threshold: float = 0.8) -> DataFrame:
    """Train documents of participants whose labels pass the agreement filter."""
    chat = read_table(spark, base_dir, "chat_messages")
    docs = dialogs.participant_documents(dialogs.distinct_messages(chat, "train", dialogs.TEXT_COLUMNS))
    return dialogs.training_documents(docs, agreed_labels(spark, base_dir, num_estimates, consent_threshold))


def test_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test index row with its participant's document ("" if silent)."""
    chat = read_table(spark, base_dir, "chat_messages")
    docs = dialogs.participant_documents(dialogs.distinct_messages(chat, "test", dialogs.TEXT_COLUMNS))
    return dialogs.scoring_documents(read_table(spark, base_dir, "test_index"), docs)


def label_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants with unusable messages and labels without messages."""
    return dialogs.label_coverage(read_table(spark, base_dir, "chat_messages"),
                                  read_table(spark, base_dir, "participant_labels"))


def threshold_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants and bots kept by each setting of the sweep grid."""
    return dialogs.consensus_threshold_coverage(
        dialogs.labelled_speakers(read_table(spark, base_dir, "chat_messages"),
                                  read_table(spark, base_dir, "participant_labels")))


def training_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts and balanced weights of the default training documents."""
    return dialogs.class_balance(labelled_documents(spark, base_dir))


def corpus_report(spark: SparkSession, base_dir: str, pattern: str = analysis.DEFAULT_PUNCTUATION,
                  null_text: str = "count", output_dir: str | None = None,
                  publish_uri: str | None = None) -> DataFrame:
    """The one-row corpus report, written as ``dialog_report.parquet``
    (replacing an older one in ``output_dir``, by default a folder of its own) and published to an object store under the
    same base name; returns the written table."""
    report = analysis.analyze_dialogs(read_table(spark, base_dir, "chat_messages"),
                                      read_table(spark, base_dir, "participant_labels"),
                                      pattern=pattern, null_text=null_text)
    name = "dialog_report" if null_text == "count" else "dialog_report_nonnull_text"
    output_dir = output_dir or fresh_path(spark, "reports")
    write_parquet(report, output_dir, name)
    written = spark.read.parquet(f"{output_dir}/{name}.parquet")
    if publish_uri is not None or null_text == "count":
        write_object_store(written, publish_uri or fresh_path(spark, "bucket"), f"{name}.parquet")
    return written


def corpus_report_nonnull_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus report with messages of NULL text ignored entirely."""
    return corpus_report(spark, base_dir, null_text="skip")
