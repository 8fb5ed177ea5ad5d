"""Hand-built cases for the agreement filter and the registry rules."""

import datetime

import pytest
from pyspark.sql import functions as F

from botsift.operators import dialogs, registry


@pytest.mark.parametrize("votes,agreement", [("num_estimates", "consent"), ("n_votes", "agreement"),
                                             ("votes_count", "consensus"), ("votes_count", "majority_share")])
def test_consensus_filter_finds_each_column_name(spark, votes, agreement):
    df = spark.createDataFrame([("a", 0, 1, 3, 0.8), ("b", 0, 1, 2, 0.9), ("c", 0, 0, 3, 0.79),
                                ("d", 0, 0, None, 0.9), ("e", 0, 1, 3, None)],
                               f"dialog_id string, participant_index bigint, is_bot bigint, {votes} bigint, {agreement} double")
    kept = sorted(r["dialog_id"] for r in dialogs.consensus_filter(df, 3, 0.8).collect())
    assert kept == ["a"]


def test_consensus_filter_first_present_column_wins(spark):
    df = spark.createDataFrame([("a", 0, 1, 1, 5, 0.9)], "dialog_id string, participant_index bigint, "
                               "is_bot bigint, num_estimates bigint, n_votes bigint, consent double")
    assert dialogs.consensus_filter(df, 2, 0.5).count() == 0


def test_consensus_filter_without_vote_or_agreement_columns(spark):
    df = spark.createDataFrame([("a", 0, 1)], "dialog_id string, participant_index bigint, is_bot bigint")
    assert dialogs.consensus_filter(df, 3, 0.99, missing_votes="pass").count() == 1
    assert dialogs.consensus_filter(df, 3, 0.99, missing_votes="one").count() == 0
    assert dialogs.consensus_filter(df, 1, 0.99, missing_votes="one").count() == 1


def test_clean_labels_drops_disagreeing_participants(spark):
    df = spark.createDataFrame([("a", 0, 1, 3, 0.8), ("a", 0, 1, 3, 0.8), ("b", 1, 1, 3, 0.8),
                                ("b", 1, 0, 3, 0.8), ("c", 0, 0, None, None), ("c", 0, 0, None, None)],
                               "dialog_id string, participant_index bigint, is_bot bigint, num_estimates bigint, consent double")
    got = sorted(tuple(r) for r in dialogs.clean_labels(df).collect())
    assert got == [("a", 0, 1, 3, 0.8), ("c", 0, 0, None, None)]


T0 = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
VERSIONS = "name string, version bigint, run_id string, current_stage string, status string, " \
           "creation_time timestamp, source string"
ALIASES = "name string, alias string, version bigint, set_at timestamp"


def _versions(spark, rows):
    return spark.createDataFrame([(n, v, f"r{n}{v}", stage, "READY", T0, "s") for n, v, stage in rows], VERSIONS)


def _aliases(spark, rows):
    return spark.createDataFrame([(n, a, v, T0 + datetime.timedelta(hours=h)) for n, a, v, h in rows], ALIASES)


def test_resolve_versions_each_fallback_level(spark):
    versions = _versions(spark, [("m1", 9, "None"), ("m1", 10, "None"),
                                 ("m2", 1, "Production"), ("m2", 2, "None"),
                                 ("m3", 1, "None"), ("m3", 2, "None"),
                                 ("m4", 1, "None"), ("m5", 3, "None"), ("m5", 4, "None")])
    aliases = _aliases(spark, [("m3", "challenger", 1, 0), ("m4", "champion", 7, 0),
                               ("m5", "champion", 3, 0), ("m5", "champion", 4, 1), ("m5", "production", 3, 2)])
    got = {r["name"]: (r["version"], r["chosen_by"], r["needs_champion"])
           for r in registry.resolve_versions(versions, aliases).collect()}
    assert got == {"m1": (10, "latest", True), "m2": (1, "stage", True), "m3": (1, "challenger", True),
                   "m4": (1, "latest", True), "m5": (4, "champion", False)}
    current = {(r["name"], r["alias"]): (r["version"], r["version_exists"])
               for r in registry.current_aliases(aliases, versions).collect()}
    assert current[("m4", "champion")] == (7, False) and current[("m5", "champion")] == (4, True)


def test_serving_model_prefers_highest_champion_version(spark):
    versions = _versions(spark, [("a", 3, "None"), ("b", 10, "None"), ("c", 12, "None")])
    aliases = _aliases(spark, [("a", "champion", 3, 0), ("b", "champion", 10, 0)])
    row = registry.resolve_serving_model(versions, aliases).collect()[0]
    assert (row["name"], row["version"], row["chosen_by"]) == ("b", 10, "champion")
    no_alias = registry.resolve_serving_model(versions, _aliases(spark, [])).collect()[0]
    assert (no_alias["name"], no_alias["version"]) == ("c", 12)
    assert registry.resolve_serving_model(versions.limit(0), aliases).count() == 0


def test_rank_runs_orders_missing_losses_last(spark):
    runs = spark.createDataFrame(
        [(f"r{i}", "e", "bot-sweep", "x", "FINISHED", T0 + datetime.timedelta(minutes=i), None, "u",
          "deleted" if i == 5 else "active") for i in range(6)],
        "run_id string, experiment_id string, experiment_name string, run_name string, status string, "
        "start_time timestamp, end_time timestamp, user_id string, lifecycle_stage string")
    params = spark.createDataFrame([(f"r{i}", "model_class", "logreg") for i in range(6)],
                                   "run_id string, key string, value string")
    losses = {0: 0.5, 1: 0.5, 2: float("nan"), 4: 0.4, 5: 0.1}
    metrics = spark.createDataFrame([(f"r{i}", "val_logloss", v, T0, 0) for i, v in losses.items()] +
                                    [("r4", "val_logloss", 0.9, T0, 1)],
                                    "run_id string, key string, value double, timestamp timestamp, step bigint")
    ranked = [r["run_id"] for r in registry.rank_runs(runs, params, metrics).orderBy("rank").collect()]
    assert ranked == ["r1", "r0", "r4", "r3", "r2"]
