"""Jobs that tell people where their time helps: whom to label next, and how long a verdict takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions.columns import PARTICIPANT_KEY
from botsift.operators import dialogs
from botsift.operators.early_verdict import verdict_after_each_message, when_settled
from botsift.operators.models import cut_lineage
from botsift.operators.running import number_rows
from botsift.plans.dataset_jobs import ingested_messages
from botsift.plans.serving_jobs import BOT_THRESHOLD, load_serving_model
from botsift.sources.tables import read_table


def messages_until_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many messages of each participant the serving model needs to call them a bot, and
    after how many its verdict no longer changes."""
    model = load_serving_model(spark, base_dir)
    messages = dialogs.distinct_messages(read_table(spark, base_dir, "chat_messages"), columns=dialogs.TEXT_COLUMNS)
    messages = messages.withColumn("text", F.coalesce("text", F.lit("")))
    if model is None:
        verdicts = messages.groupBy(*PARTICIPANT_KEY).agg(F.count(F.lit(1)).alias("num_messages")).select(
            "*", F.lit(None).cast("bigint").alias("flagged_after"), F.lit(1).cast("bigint").alias("settled_after"),
            F.lit(0.0).alias("final_probability"))
        return verdicts
    return when_settled(verdict_after_each_message(messages, model), BOT_THRESHOLD)


def participants_to_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants of new dialog files whom nobody has labelled, those first about whom the
    serving model is least sure."""
    messages = ingested_messages(spark, base_dir).filter(F.col("split") == "train")
    labelled = read_table(spark, base_dir, "participant_labels").select(*PARTICIPANT_KEY)
    # Kept, because counts and terms would each sort all messages again beside their own rows.
    messages = cut_lineage(messages.join(labelled, PARTICIPANT_KEY, "left_anti").select(*PARTICIPANT_KEY, "pos", "text"))
    counts = messages.groupBy(*PARTICIPANT_KEY).agg(F.count(F.lit(1)).alias("num_messages"))
    model = load_serving_model(spark, base_dir)
    if model is None:
        scored = counts.withColumn("is_bot_probability", F.lit(0.0))
    else:
        scored = counts.join(model.score_messages(counts, messages), PARTICIPANT_KEY)
    unsure = F.round(F.abs(F.col("is_bot_probability") - BOT_THRESHOLD), 6)
    return number_rows(scored, [unsure, *PARTICIPANT_KEY], "priority")
