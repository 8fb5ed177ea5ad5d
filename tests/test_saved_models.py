import pytest

from botsift.plans import serving_jobs, serving_sql
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (serving_jobs.participant_bot_share, serving_sql.PARTICIPANT_BOT_SHARE_SQL),
    (serving_jobs.explained_verdicts, serving_sql.EXPLAINED_VERDICTS_SQL),
    (serving_jobs.live_participant_scores, serving_sql.LIVE_PARTICIPANT_SCORES_SQL),
    (serving_jobs.serving_traffic_report, serving_sql.SERVING_TRAFFIC_REPORT_SQL),
    (serving_jobs.live_model_comparison, serving_sql.LIVE_MODEL_COMPARISON_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_saved_model_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
