"""Named Parquet tables of the bot-detection dataset, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a dataset folder holds, one ``<name>.parquet`` each.
DATASET_TABLES = (
    "chat_messages", "dialog_dumps", "participant_labels", "test_index",
    "experiment_runs", "run_params", "run_metrics", "model_versions",
    "model_aliases", "model_terms", "message_requests",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; projections and filters applied
    later are pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(base_dir, name))


class Dataset:
    """Lazy accessors for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in DATASET_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
