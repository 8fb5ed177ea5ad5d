import pytest

from botsift.plans import dialog_jobs as jobs
from botsift.plans import dialog_sql as sql

from oracle import assert_same

CASES = [
    (jobs.normalized_messages, sql.NORMALIZED_MESSAGES_SQL),
    (jobs.cleaned_labels, sql.CLEAN_LABELS_SQL),
    (jobs.agreed_labels, sql.AGREED_LABELS_SQL),
    (jobs.labelled_messages, sql.LABELLED_MESSAGES_SQL),
    (jobs.dialog_feature_table, sql.DIALOG_FEATURES_SQL),
    (jobs.documents, sql.DOCUMENTS_SQL),
    (jobs.labelled_documents, sql.LABELLED_DOCUMENTS_SQL),
    (jobs.test_documents, sql.TEST_DOCUMENTS_SQL),
    (jobs.label_issues, sql.LABEL_ISSUES_SQL),
    (jobs.threshold_coverage, sql.THRESHOLD_COVERAGE_SQL),
    (jobs.training_class_balance, sql.CLASS_BALANCE_SQL),
    (jobs.corpus_report, sql.CORPUS_REPORT_SQL),
    (jobs.corpus_report_nonnull_text, sql.CORPUS_REPORT_NONNULL_TEXT_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, job, reference, scale, request):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), reference, base)


def test_reports_on_two_folders_stay_readable(spark, odd, sf0001):
    first = jobs.corpus_report(spark, odd)
    before = first.collect()
    second = jobs.corpus_report(spark, sf0001).collect()
    assert first.collect() == before != second
