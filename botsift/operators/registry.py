"""Queries over the run-tracking store and the model registry.

Inputs are the store's tables: runs, parameters (one row per key), metric
history (one row per logged value), model versions and the append-only
alias log.  Every per-run or per-model step is a grouped aggregate with a
partial (map-side) phase; windows run only over per-class candidates with a
row-number limit, which Spark evaluates as a partial top-k before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.columns import latest_value, missing_last

# The ten metrics a training run logs: train_ and val_ of each of these.
METRIC_NAMES = ("num_dialogs", "logloss", "accuracy", "roc_auc", "f1")
METRIC_KEYS = tuple(f"{part}_{m}" for part in ("train", "val") for m in METRIC_NAMES)

# Alias priority when choosing the version serving loads.
ALIAS_PRIORITY = ("champion", "production", "challenger")

MODEL_CLASSES = ("logreg", "svc")


def latest_metrics(run_metrics: DataFrame, keys=METRIC_KEYS) -> DataFrame:
    """(run_id, key, value): the value now in force for each run and key."""
    df = run_metrics
    if keys is not None:
        df = df.filter(F.col("key").isin(list(keys)))
    return df.groupBy("run_id", "key").agg(latest_value("value").alias("value"))


def metric_wide(run_metrics: DataFrame, keys=METRIC_KEYS) -> DataFrame:
    """One row per run with a column per metric key (NULL if never logged)."""
    latest = latest_metrics(run_metrics, keys)
    return latest.groupBy("run_id").pivot("key", list(keys)).agg(F.first("value"))


def run_metric_table(experiment_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Every run with the latest value of each of its ten metrics."""
    wide = metric_wide(run_metrics)
    runs = experiment_runs.select("run_id", "experiment_name", "status")
    out = runs.join(wide, "run_id", "left")
    cols = [F.col("run_id"), F.col("experiment_name"), F.col("status")]
    for key in METRIC_KEYS:
        c = F.col(key)
        cols.append((c.try_cast("bigint") if key.endswith("num_dialogs") else c.cast("double")).alias(key))
    return out.select(*cols)


def _param(key: str):
    return F.max(F.when(F.col("key") == key, F.col("value")))


def run_parameters(run_params: DataFrame) -> DataFrame:
    """One row per run with its logged settings as typed columns."""
    wanted = ["model_class", "model_type", "num_estimates", "consent_threshold",
              "model_params.C", "model_params.kernel"]
    wide = run_params.filter(F.col("key").isin(wanted)).groupBy("run_id").agg(
        _param("model_class").alias("model_class"),
        _param("model_type").alias("model_type"),
        _param("num_estimates").alias("_ne"),
        _param("consent_threshold").alias("_ct"),
        _param("model_params.C").alias("_c"),
        _param("model_params.kernel").alias("kernel"),
    )
    return wide.select(
        "run_id", "model_class", "model_type",
        F.col("_ne").try_cast("decimal(38,10)").try_cast("bigint").alias("num_estimates"),
        F.col("_ct").try_cast("double").alias("consent_threshold"),
        F.col("_c").try_cast("double").alias("c"),
        "kernel",
    )


def run_parameter_table(experiment_runs: DataFrame, run_params: DataFrame) -> DataFrame:
    """Every run with its parsed settings; parameters of unknown runs ignored."""
    return experiment_runs.select("run_id").join(run_parameters(run_params), "run_id", "left").select(
        "run_id", "model_class", "model_type", "num_estimates", "consent_threshold", "c", "kernel")


def candidate_runs(experiment_runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame,
                   experiment: str = "bot-sweep", classes=MODEL_CLASSES) -> DataFrame:
    """Runs of one experiment, not deleted, of a known model class, with
    their validation log loss (NULL when never logged)."""
    runs = experiment_runs.filter((F.col("experiment_name") == experiment)
                                  & (F.col("lifecycle_stage") != "deleted")) \
                          .select("run_id", "start_time")
    klass = run_params.filter((F.col("key") == "model_class") & F.col("value").isin(list(classes))) \
                      .groupBy("run_id").agg(F.max("value").alias("model_class"))
    loss = latest_metrics(run_metrics, ["val_logloss"]).select("run_id", F.col("value").alias("val_logloss"))
    return runs.join(klass, "run_id", "inner").join(loss, "run_id", "left")


def _loss_order():
    loss = F.col("val_logloss")
    return [missing_last(loss).asc(), F.when(missing_last(loss) == 0, loss).asc(),
            F.col("start_time").desc(), F.col("run_id").asc()]


def rank_runs(experiment_runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame,
              experiment: str = "bot-sweep", classes=MODEL_CLASSES, k: int = 20) -> DataFrame:
    """Per model class the ``k`` best runs by validation log loss (NaN and
    missing last), ties to the newest start, then the smaller run id."""
    cands = candidate_runs(experiment_runs, run_params, run_metrics, experiment, classes)
    w = Window.partitionBy("model_class").orderBy(*_loss_order())
    ranked = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("model_class", F.col("rank").cast("bigint").alias("rank"),
                         "run_id", "val_logloss", "start_time")


def latest_versions(model_versions: DataFrame) -> DataFrame:
    """Per model: highest version, and highest version in stage Production."""
    return model_versions.groupBy("name").agg(
        F.max("version").cast("bigint").alias("latest_version"),
        F.max(F.when(F.col("current_stage") == "Production", F.col("version"))).cast("bigint")
         .alias("production_version"))


def current_aliases(model_aliases: DataFrame, model_versions: DataFrame) -> DataFrame:
    """The alias rows in force: newest ``set_at`` per (name, alias), ties to
    the larger version, flagged when the version does not exist."""
    newest = model_aliases.groupBy("name", "alias").agg(
        F.max_by(F.struct("version", "set_at"), F.struct("set_at", "version")).alias("_r"))
    newest = newest.select("name", "alias", F.col("_r.version").cast("bigint").alias("version"),
                           F.col("_r.set_at").alias("set_at"))
    known = model_versions.select("name", "version").distinct().withColumn("version_exists", F.lit(True))
    return newest.join(known, ["name", "version"], "left").select(
        "name", "alias", "version", "set_at",
        F.coalesce(F.col("version_exists"), F.lit(False)).alias("version_exists"))


def resolve_versions(model_versions: DataFrame, model_aliases: DataFrame) -> DataFrame:
    """Per model the version serving loads and the rule that chose it:
    champion, production or challenger alias; else newest Production
    version (stage); else newest version (latest)."""
    live = current_aliases(model_aliases, model_versions).filter(F.col("version_exists")) \
        .filter(F.col("alias").isin(list(ALIAS_PRIORITY)))
    by_alias = live.groupBy("name").agg(
        *[F.max(F.when(F.col("alias") == a, F.col("version"))).alias(f"_{a}") for a in ALIAS_PRIORITY])
    base = latest_versions(model_versions).join(by_alias, "name", "left")
    version = F.coalesce(*[F.col(f"_{a}") for a in ALIAS_PRIORITY],
                         F.col("production_version"), F.col("latest_version"))
    chosen = F.when(F.col("_champion").isNotNull(), F.lit("champion"))
    for a in ALIAS_PRIORITY[1:]:
        chosen = chosen.when(F.col(f"_{a}").isNotNull(), F.lit(a))
    chosen = chosen.when(F.col("production_version").isNotNull(), F.lit("stage")).otherwise(F.lit("latest"))
    return base.select(
        "name", version.cast("bigint").alias("version"), chosen.alias("chosen_by"),
        (chosen != F.lit("champion")).alias("needs_champion"),
        F.col("_champion").cast("bigint").alias("champion_version"),
        "latest_version")


def resolve_serving_model(model_versions: DataFrame, model_aliases: DataFrame,
                          name: str | None = None) -> DataFrame:
    """One row (name, version, chosen_by): the model serving loads.

    Without ``name`` the model whose current champion has the highest version
    number wins (ties: smaller name); if no model has a champion, the model
    with the highest version.  The sort runs over one row per model.
    """
    resolved = resolve_versions(model_versions, model_aliases)
    if name is not None:
        resolved = resolved.filter(F.col("name") == name)
    has_champion = F.col("champion_version").isNotNull()
    ordered = resolved.orderBy(
        has_champion.desc(),
        F.when(has_champion, F.col("champion_version")).otherwise(F.col("latest_version")).desc(),
        F.col("name").asc())
    return ordered.limit(1).select("name", "version", "chosen_by")


def _seconds_between(start, end):
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def run_time_summary(experiment_runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per model type: number of finished active runs and min / median / max
    of run duration and of start-to-first-metric time, in seconds."""
    runs = experiment_runs.filter((F.col("status") == "FINISHED") & (F.col("lifecycle_stage") == "active")) \
                          .select("run_id", "start_time", "end_time")
    mtype = run_params.filter(F.col("key") == "model_type").groupBy("run_id") \
                      .agg(F.max("value").alias("model_type"))
    first = run_metrics.groupBy("run_id").agg(F.min("timestamp").alias("_first"))
    df = runs.join(mtype, "run_id", "left").join(first, "run_id", "left")
    df = df.select("model_type",
                   _seconds_between(F.col("start_time"), F.col("end_time")).alias("d"),
                   _seconds_between(F.col("start_time"), F.col("_first")).alias("f"))
    return df.groupBy("model_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_runs"),
        F.min("d").alias("min_duration_s"), F.percentile("d", 0.5).alias("median_duration_s"),
        F.max("d").alias("max_duration_s"),
        F.min("f").alias("min_first_metric_s"), F.percentile("f", 0.5).alias("median_first_metric_s"),
        F.max("f").alias("max_first_metric_s"))


def version_lineage(model_versions: DataFrame, model_aliases: DataFrame, experiment_runs: DataFrame,
                    run_params: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Each model version with its run's settings, validation loss and the
    aliases now pointing at it."""
    versions = model_versions.select("name", "version", "run_id", "current_stage").distinct()
    runs = experiment_runs.select("run_id", "run_name", "status", F.lit(True).alias("run_found"))
    params = run_parameters(run_params).select("run_id", "num_estimates", "consent_threshold", "model_class")
    loss = latest_metrics(run_metrics, ["val_logloss"]).select("run_id", F.col("value").alias("val_logloss"))
    pointing = current_aliases(model_aliases, model_versions).groupBy("name", "version").agg(
        F.array_sort(F.collect_list("alias")).alias("aliases"))
    df = versions.join(runs, "run_id", "left").join(params, "run_id", "left") \
                 .join(loss, "run_id", "left").join(pointing, ["name", "version"], "left")
    return df.select(
        "name", F.col("version").cast("bigint").alias("version"), "run_id", "current_stage",
        F.coalesce(F.col("run_found"), F.lit(False)).alias("run_found"),
        "run_name", "status", "num_estimates", "consent_threshold", "model_class", "val_logloss",
        F.coalesce(F.col("aliases"), F.array().cast("array<string>")).alias("aliases"))


def promote_best(experiment_runs: DataFrame, run_params: DataFrame, run_metrics: DataFrame,
                 model_versions: DataFrame, experiment: str = "bot-sweep",
                 classes=MODEL_CLASSES) -> tuple[DataFrame, DataFrame]:
    """Champion and challenger of each class's registered model.

    Returns ``(promotions, skipped)``: promotions has one row per alias
    (name, alias, version, run_id, val_logloss); skipped names each class
    left unchanged and why (fewer than two runs, or a run without a
    registered version of ``model-<class>``).
    """
    cands = candidate_runs(experiment_runs, run_params, run_metrics, experiment, classes)
    sizes = cands.groupBy("model_class").agg(F.count(F.lit(1)).alias("_n"))
    top2 = rank_runs(experiment_runs, run_params, run_metrics, experiment, classes, k=2)
    top2 = top2.join(sizes, "model_class").filter(F.col("_n") >= 2)
    top2 = top2.withColumn("name", F.concat(F.lit("model-"), F.col("model_class")))
    newest = model_versions.groupBy("name", "run_id").agg(F.max("version").cast("bigint").alias("version"))
    picked = top2.join(newest, ["name", "run_id"], "left")
    per_class = picked.groupBy("model_class").agg(F.count("version").alias("_with_version"))
    complete = per_class.filter(F.col("_with_version") == 2).select("model_class")
    promotions = picked.join(complete, "model_class", "left_semi").select(
        "name", F.when(F.col("rank") == 1, F.lit("champion")).otherwise(F.lit("challenger")).alias("alias"),
        "version", "run_id", "val_logloss")
    all_classes = cands.sparkSession.createDataFrame([(c,) for c in classes], "model_class string")
    reason = (F.when(F.coalesce(F.col("_n"), F.lit(0)) < 2, F.lit("fewer than two candidate runs"))
               .when(F.col("_with_version") < 2, F.lit("a top run has no registered version")))
    skipped = all_classes.join(sizes, "model_class", "left").join(per_class, "model_class", "left") \
        .select("model_class", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return promotions, skipped
