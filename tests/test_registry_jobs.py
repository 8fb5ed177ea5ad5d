from concurrent.futures import ThreadPoolExecutor

import pytest

from botsift.plans import registry_jobs as jobs
from botsift.plans import registry_sql as sql

from oracle import assert_same


def _serving_model(spark, base):
    return jobs.serving_model(spark, base, backfill_champion=False)


def _serving_versions(spark, base):
    return jobs.serving_versions(spark, base, backfill_champion=False)


def _promotions(spark, base):
    from botsift.operators import registry
    from botsift.sources.tables import read_table
    promotions, _ = registry.promote_best(*(read_table(spark, base, t) for t in (
        "experiment_runs", "run_params", "run_metrics", "model_versions")))
    return promotions


CASES = [
    (jobs.run_metric_table, sql.RUN_METRIC_TABLE_SQL),
    (jobs.run_parameter_table, sql.RUN_PARAMETER_TABLE_SQL),
    (jobs.ranked_runs, sql.RANK_RUNS_SQL),
    (jobs.latest_model_versions, sql.LATEST_VERSIONS_SQL),
    (jobs.aliases_in_force, sql.CURRENT_ALIASES_SQL),
    (_serving_versions, sql.RESOLVE_VERSIONS_SQL),
    (_serving_model, sql.SERVING_MODEL_SQL),
    (jobs.run_durations, sql.RUN_DURATIONS_SQL),
    (jobs.model_version_lineage, sql.VERSION_LINEAGE_SQL),
    (_promotions, sql.PROMOTIONS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_registry_job_matches_reference_sql(spark, job, reference, scale, request):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), reference, base)


def test_serving_model_backfills_champion(spark, sf001, tmp_path):
    chosen = jobs.serving_model(spark, sf001, appended_dir=str(tmp_path)).collect()[0]
    if chosen["chosen_by"] != "champion":
        appended = spark.read.parquet(str(tmp_path / "model_aliases")).collect()
        assert [(r["name"], r["alias"], r["version"]) for r in appended] == \
            [(chosen["name"], "champion", chosen["version"])]


def test_promotion_appends_aliases(spark, sf001, tmp_path):
    promoted = jobs.promote_champions(spark, sf001, appended_dir=str(tmp_path))
    log = spark.read.parquet(str(tmp_path / "model_aliases"))
    assert log.count() == promoted.count()


def test_serving_sees_the_alias_it_appended(spark, sf001, tmp_path):
    first = jobs.serving_model(spark, sf001, appended_dir=str(tmp_path)).collect()[0]
    aliases = jobs.registry_table(spark, sf001, "model_aliases", str(tmp_path)).count()
    second = jobs.serving_model(spark, sf001, appended_dir=str(tmp_path)).collect()[0]
    assert (second["name"], second["version"], second["chosen_by"]) == (first["name"], first["version"], "champion")
    assert jobs.registry_table(spark, sf001, "model_aliases", str(tmp_path)).count() == aliases
