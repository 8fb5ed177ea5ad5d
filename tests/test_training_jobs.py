"""Training jobs from the tables to their written results, on the smallest scale."""

import glob

import pytest
from pyspark.sql import functions as F

from botsift.plans import training_jobs
from botsift.sources.tables import read_table


def test_fit_and_submit_scores_the_index_and_records_the_run(spark, sf0001, tmp_path):
    registry, out = str(tmp_path / "registry"), str(tmp_path / "out")
    scores = training_jobs.fit_and_submit(spark, sf0001, out, registry).collect()
    index = [r["ID"] for r in read_table(spark, sf0001, "test_index").select("ID").collect()]
    assert sorted(r["ID"] for r in scores) == sorted(index)
    assert all(0.0 <= r["is_bot"] <= 1.0 for r in scores)
    files = sorted(glob.glob(f"{out}/submission.csv/part-*.csv"))
    assert files and all(open(f).readline() == "ID,is_bot\n" for f in files)
    versions = spark.read.parquet(f"{registry}/model_versions*").filter(F.col("name") == "model")
    assert versions.count() == 1


def test_a_failed_class_leaves_the_other_finished(spark, sf0001, monkeypatch):
    prepare = training_jobs.models.classifier_input

    def no_kernel(features, kind="logreg", **options):
        if kind == "svc":
            raise RuntimeError("no kernel model today")
        return prepare(features, kind, **options)

    monkeypatch.setattr(training_jobs.models, "classifier_input", no_kernel)
    table = training_jobs.prepare_training_table(spark, sf0001)
    rows = training_jobs.train_settings(table, [(1, 0.8, "logreg"), (1, 0.8, "svc")])
    assert [(r["model_class"], r["status"]) for r in rows] == [("logreg", "FINISHED"), ("svc", "FAILED")]
    assert rows[0]["model"] is not None and rows[0]["val_num_dialogs"] > 0


def test_every_participant_gets_a_score(spark, sf0001):
    scored = training_jobs.score_participants(spark, sf0001).collect()
    speakers = read_table(spark, sf0001, "chat_messages").select("dialog_id", "participant_index").distinct().count()
    assert len(scored) == speakers
    assert all((r["is_bot_probability"] >= 0.5) == bool(r["is_bot_pred"]) for r in scored)


def test_a_sweep_reaches_the_optima_of_single_fits_and_serves(spark, odd, tmp_path):
    registry = str(tmp_path / "registry")
    swept = {r["run_name"]: r for r in training_jobs.experiment_sweep(spark, odd, appended_dir=registry, registry_base=None).collect()}
    assert len(swept) == 10 and {r["status"] for r in swept.values()} == {"FINISHED"}
    table = training_jobs.prepare_training_table(spark, odd)
    for kind in ("logreg", "svc"):
        alone = training_jobs.train_run(table, 1, 0.8, kind)
        together = swept[alone["run_name"]]
        for name in ("train_num_dialogs", "val_num_dialogs", "train_logloss", "val_logloss", "val_roc_auc"):
            assert together[name] == pytest.approx(alone[name], rel=1e-4)
    runs = spark.read.parquet(f"{registry}/experiment_runs*").orderBy("start_time").collect()
    assert [r["run_name"] for r in runs] == [training_jobs.run_name(c, n, t) for n, t, c in training_jobs.sweep_settings()]
