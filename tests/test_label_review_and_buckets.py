"""Label review by folds, published buckets and split label joins."""

from pyspark.sql import functions as F

from botsift.operators import dialogs

LABELS = "dialog_id string, participant_index bigint, is_bot bigint, num_estimates bigint, consent double"


def _judged(df):
    return {(r["dialog_id"], r["participant_index"]): r for r in df.collect()}


def test_label_join_splits_a_participant_with_most_messages(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("d"), F.col("id") % 500))
        messages = spark.range(0, 60000, 1, 8).select(hot.alias("dialog_id"), F.col("id").alias("pos"),
                                                      F.lit(0).cast("bigint").alias("participant_index"),
                                                      F.sha2(F.col("id").cast("string"), 256).alias("text"))
        labels = messages.select("dialog_id", "participant_index", F.lit(1).alias("is_bot"))
        joined = dialogs.label_messages(messages, dialogs.clean_labels(labels))
        assert len(joined.collect()) == 60000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
