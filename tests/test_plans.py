"""Plan shape: filters and projections reach the scans, relational jobs run
without Python evaluation, and no table-sized input is gathered into a
single partition."""

import pytest

from botsift.plans import dialog_jobs, registry_jobs, serving_jobs, training_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

RELATIONAL = [dialog_jobs.normalized_messages, dialog_jobs.cleaned_labels, dialog_jobs.labelled_messages,
              dialog_jobs.dialog_feature_table, dialog_jobs.documents, dialog_jobs.labelled_documents,
              dialog_jobs.test_documents, dialog_jobs.label_issues, dialog_jobs.threshold_coverage,
              registry_jobs.run_metric_table, registry_jobs.ranked_runs, registry_jobs.model_version_lineage,
              serving_jobs.validated_requests, serving_jobs.logged_dialog_history, training_jobs.text_ngrams]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


# Global aggregates end in one partition, fed only by one partial row per task.
GLOBAL_AGGREGATES = {"threshold_coverage"}


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_relational_jobs_stay_in_the_jvm(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan
    if job.__name__ not in GLOBAL_AGGREGATES:
        assert "SinglePartition" not in plan, plan


def test_report_filters_and_prunes_at_the_scan(spark, sf001, capsys):
    from botsift.operators import analysis
    from botsift.sources.tables import read_table
    report = analysis.analyze_dialogs(read_table(spark, sf001, "chat_messages"),
                                      read_table(spark, sf001, "participant_labels"))
    plan = _plan(report, capsys)
    assert "EqualTo(split,train)" in plan
    assert "ReadSchema: struct<dialog_id:string,split:string,pos:bigint,participant_index:bigint,text:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
