"""Jobs over the run-tracking store and model registry of a dataset folder.

Jobs that change the registry append rows to tables in a registry folder
(``model_aliases``, ``model_versions``, ``experiment_runs``, ``run_params``,
``run_metrics``), so the base tables are never rewritten.  Every job takes that
folder as ``appended_dir`` and reads the base tables plus the rows appended there;
without it, a job starts a new registry folder over the base tables.  Without a
dataset folder, the registry holds the appended rows alone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import registry
from botsift.session import fresh_path
from botsift.sources.tables import read_table


REGISTRY_SCHEMAS = {
    "experiment_runs": "run_id string, experiment_id string, experiment_name string, run_name string, "
                       "status string, start_time timestamp, end_time timestamp, user_id string, "
                       "lifecycle_stage string",
    "run_params": "run_id string, key string, value string",
    "run_metrics": "run_id string, key string, value double, timestamp timestamp, step bigint",
    "model_versions": "name string, version bigint, run_id string, current_stage string, status string, "
                      "creation_time timestamp, source string",
    "model_aliases": "name string, alias string, version bigint, set_at timestamp",
}


def registry_dir(spark: SparkSession) -> str:
    """A new registry folder."""
    return fresh_path(spark, "registry")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def registry_table(spark: SparkSession, base_dir: str | None, name: str,
                   appended_dir: str | None = None) -> DataFrame:
    """A registry table: the base table, if any, plus rows appended by jobs."""
    path = f"{appended_dir}/{name}"
    if appended_dir is None or not _exists(spark, path):
        return read_table(spark, base_dir, name) if base_dir else spark.createDataFrame([], REGISTRY_SCHEMAS[name])
    extra = spark.read.schema(REGISTRY_SCHEMAS[name]).parquet(path)
    if base_dir is None:
        return extra
    base = read_table(spark, base_dir, name)
    return base.unionByName(extra.select(*base.columns))


def append_rows(spark: SparkSession, df: DataFrame, name: str, appended_dir: str) -> None:
    """Append rows to a registry table in the registry folder."""
    df.write.mode("append").parquet(f"{appended_dir}/{name}")


def run_metric_table(spark: SparkSession, base_dir: str | None, appended_dir: str | None = None) -> DataFrame:
    return registry.run_metric_table(registry_table(spark, base_dir, "experiment_runs", appended_dir),
                                     registry_table(spark, base_dir, "run_metrics", appended_dir))


def run_parameter_table(spark: SparkSession, base_dir: str | None, appended_dir: str | None = None) -> DataFrame:
    return registry.run_parameter_table(registry_table(spark, base_dir, "experiment_runs", appended_dir),
                                        registry_table(spark, base_dir, "run_params", appended_dir))


def ranked_runs(spark: SparkSession, base_dir: str | None, experiment: str = "bot-sweep", k: int = 20,
                appended_dir: str | None = None) -> DataFrame:
    return registry.rank_runs(registry_table(spark, base_dir, "experiment_runs", appended_dir),
                              registry_table(spark, base_dir, "run_params", appended_dir),
                              registry_table(spark, base_dir, "run_metrics", appended_dir), experiment, k=k)


def latest_model_versions(spark: SparkSession, base_dir: str | None, appended_dir: str | None = None) -> DataFrame:
    return registry.latest_versions(registry_table(spark, base_dir, "model_versions", appended_dir))


def aliases_in_force(spark: SparkSession, base_dir: str | None, appended_dir: str | None = None) -> DataFrame:
    return registry.current_aliases(registry_table(spark, base_dir, "model_aliases", appended_dir),
                                    registry_table(spark, base_dir, "model_versions", appended_dir))


def _alias_rows(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    now = datetime.datetime.now(datetime.timezone.utc)
    return spark.createDataFrame([(n, a, int(v), now) for n, a, v in rows],
                                 "name string, alias string, version bigint, set_at timestamp")


def serving_versions(spark: SparkSession, base_dir: str | None, backfill_champion: bool = True,
                     appended_dir: str | None = None) -> DataFrame:
    """Per model the version serving loads; with ``backfill_champion`` a
    champion alias is appended for each model that has none in force."""
    versions = registry_table(spark, base_dir, "model_versions", appended_dir)
    aliases = registry_table(spark, base_dir, "model_aliases", appended_dir)
    resolved = registry.resolve_versions(versions, aliases) \
        .select("name", "version", "chosen_by", "needs_champion")
    if not backfill_champion:
        return resolved
    appended_dir = appended_dir or registry_dir(spark)
    path = fresh_path(spark, "serving_versions")
    resolved.write.parquet(path)
    resolved = spark.read.parquet(path)
    missing = resolved.filter(F.col("needs_champion")).select(
        "name", F.lit("champion").alias("alias"), "version",
        F.current_timestamp().alias("set_at"))
    append_rows(spark, missing, "model_aliases", appended_dir)
    return resolved


def serving_model(spark: SparkSession, base_dir: str | None, name: str | None = None,
                  backfill_champion: bool = True, appended_dir: str | None = None) -> DataFrame:
    """The one model and version serving loads (error when there are no
    versions); appends a champion alias for it when none is in force."""
    chosen = registry.resolve_serving_model(registry_table(spark, base_dir, "model_versions", appended_dir),
                                            registry_table(spark, base_dir, "model_aliases", appended_dir), name)
    rows = chosen.collect()
    if not rows:
        raise LookupError("no registered model versions" if name is None else f"no versions of {name!r}")
    row = rows[0]
    appended_dir = appended_dir or registry_dir(spark)
    if backfill_champion and row["chosen_by"] != "champion":
        append_rows(spark, _alias_rows(spark, [(row["name"], "champion", row["version"])]),
                    "model_aliases", appended_dir)
    return spark.createDataFrame([(row["name"], row["version"], row["chosen_by"])],
                                 "name string, version bigint, chosen_by string")


def run_durations(spark: SparkSession, base_dir: str | None, appended_dir: str | None = None) -> DataFrame:
    return registry.run_time_summary(registry_table(spark, base_dir, "experiment_runs", appended_dir),
                                     registry_table(spark, base_dir, "run_params", appended_dir),
                                     registry_table(spark, base_dir, "run_metrics", appended_dir))


def model_version_lineage(spark: SparkSession, base_dir: str | None, appended_dir: str | None = None) -> DataFrame:
    return registry.version_lineage(*(registry_table(spark, base_dir, t, appended_dir) for t in (
        "model_versions", "model_aliases", "experiment_runs", "run_params", "run_metrics")))


def promote_champions(spark: SparkSession, base_dir: str | None, experiment: str = "bot-sweep",
                      appended_dir: str | None = None) -> DataFrame:
    """Make each class's best run the champion and the second the challenger.

    The new alias rows are appended to the registry's alias log with the
    time they were set; classes left unchanged are written to
    ``promotion_skipped`` with the reason.
    """
    appended_dir = appended_dir or registry_dir(spark)
    promotions, skipped = registry.promote_best(*(registry_table(spark, base_dir, t, appended_dir) for t in (
        "experiment_runs", "run_params", "run_metrics", "model_versions")), experiment=experiment)
    path = fresh_path(spark, "promotions")
    promotions.write.parquet(path)
    promotions = spark.read.parquet(path)
    skipped.write.mode("overwrite").parquet(f"{appended_dir}/promotion_skipped")
    append_rows(spark, promotions.select("name", "alias", "version",
                                         F.current_timestamp().alias("set_at")),
                "model_aliases", appended_dir)
    return promotions
