"""Reference SQL (DuckDB dialect) stating what the dialog jobs return.

Each constant runs over the dataset's tables registered as views under
their own names; the test suite compares the Spark jobs with them.
"""

# Shared common table expressions.
_TRAIN_MESSAGES = "train_msgs AS (SELECT DISTINCT * FROM chat_messages WHERE split = 'train')"
_CLEAN_LABELS = """
distinct_labels AS (SELECT DISTINCT * FROM participant_labels),
single_labels AS (
  SELECT dialog_id, participant_index FROM distinct_labels GROUP BY 1, 2 HAVING count(*) = 1),
clean_labels AS (
  SELECT d.* FROM distinct_labels d JOIN single_labels s USING (dialog_id, participant_index))"""


def _documents(split_filter: str) -> str:
    return f"""
docs AS (
  SELECT dialog_id, participant_index, max(split) AS split,
         string_agg(coalesce(text, ''), ' ' ORDER BY pos) AS text_concat,
         count(*)::BIGINT AS num_messages
  FROM (SELECT DISTINCT * FROM chat_messages {split_filter})
  GROUP BY 1, 2)"""


NORMALIZED_MESSAGES_SQL = """
SELECT dialog_id, split, pos::BIGINT AS pos, coalesce(message, 0)::BIGINT AS message,
       participant_index::BIGINT AS participant_index, coalesce(text, '') AS text
FROM (SELECT DISTINCT * FROM chat_messages)
"""

CLEAN_LABELS_SQL = f"WITH {_CLEAN_LABELS.strip()} SELECT * FROM clean_labels"

AGREED_LABELS_SQL = f"""WITH {_CLEAN_LABELS.strip()}
SELECT * FROM clean_labels WHERE coalesce(num_estimates >= 1 AND consent >= 0.8, false)"""

LABELLED_MESSAGES_SQL = f"""WITH {_TRAIN_MESSAGES}, {_CLEAN_LABELS.strip()}
SELECT m.dialog_id, m.pos, m.participant_index, m.text, l.is_bot
FROM train_msgs m JOIN clean_labels l USING (dialog_id, participant_index)"""


def _features(pattern: str = "[,.]", text_filter: str = "") -> str:
    return f"""
labelled AS (
  SELECT m.dialog_id, m.text, l.is_bot
  FROM train_msgs m JOIN clean_labels l USING (dialog_id, participant_index) {text_filter}),
features AS (
  SELECT dialog_id,
         sum(length(text))::BIGINT AS num_chars,
         avg(length(text))::DOUBLE AS mean_chars,
         avg(CASE WHEN regexp_matches(text, '{pattern}') THEN 1.0 ELSE 0.0 END)::DOUBLE AS mean_punct,
         count(*)::BIGINT AS num_messages,
         max(is_bot)::BIGINT AS has_bot
  FROM labelled GROUP BY dialog_id)"""


DIALOG_FEATURES_SQL = f"""WITH {_TRAIN_MESSAGES}, {_CLEAN_LABELS.strip()}, {_features().strip()}
SELECT * FROM features"""


def _report(text_filter: str = "") -> str:
    return f"""WITH {_TRAIN_MESSAGES}, {_CLEAN_LABELS.strip()}, {_features(text_filter=text_filter).strip()},
kept AS (SELECT * FROM features WHERE num_messages > 5)
SELECT count(*)::BIGINT AS num_dialogs,
       count(*) FILTER (WHERE has_bot = 1)::BIGINT AS num_bot_dialogs,
       count(*) FILTER (WHERE has_bot = 0)::BIGINT AS num_human_dialogs,
       avg(num_chars)::DOUBLE AS avg_dialog_length,
       avg(mean_chars)::DOUBLE AS avg_text_length,
       avg(num_messages)::DOUBLE AS avg_num_messages,
       (covar_pop(mean_punct, has_bot) / nullif(stddev_pop(mean_punct) * stddev_pop(has_bot), 0))::DOUBLE
         AS punctuation_is_bot_corr
FROM kept"""


CORPUS_REPORT_SQL = _report()
CORPUS_REPORT_NONNULL_TEXT_SQL = _report("WHERE m.text IS NOT NULL")

DOCUMENTS_SQL = f"WITH {_documents('').strip()} SELECT * FROM docs"

LABELLED_DOCUMENTS_SQL = f"""WITH {_documents("WHERE split = 'train'").strip()}, {_CLEAN_LABELS.strip()}
SELECT d.dialog_id, d.participant_index, d.text_concat, l.is_bot, l.num_estimates, l.consent
FROM docs d JOIN clean_labels l USING (dialog_id, participant_index)
WHERE coalesce(l.num_estimates >= 1 AND l.consent >= 0.8, false)"""

TEST_DOCUMENTS_SQL = f"""WITH {_documents("WHERE split = 'test'").strip()}
SELECT t.ID, t.dialog_id, t.participant_index, coalesce(d.text_concat, '') AS text_concat
FROM test_index t LEFT JOIN docs d USING (dialog_id, participant_index)"""

LABEL_ISSUES_SQL = f"""WITH {_TRAIN_MESSAGES},
speakers AS (SELECT dialog_id, participant_index, count(*) AS num_messages FROM train_msgs GROUP BY 1, 2),
label_rows AS (
  SELECT dialog_id, participant_index, count(*) AS num_label_rows,
         count(DISTINCT (is_bot, num_estimates, consent)) AS distinct_rows
  FROM participant_labels GROUP BY 1, 2),
both_sides AS (
  SELECT coalesce(s.dialog_id, l.dialog_id) AS dialog_id,
         coalesce(s.participant_index, l.participant_index) AS participant_index,
         s.num_messages, l.num_label_rows, l.distinct_rows
  FROM speakers s FULL OUTER JOIN label_rows l
    ON s.dialog_id = l.dialog_id AND s.participant_index = l.participant_index)
SELECT dialog_id, participant_index,
       CASE WHEN num_messages IS NULL THEN 'no_messages'
            WHEN num_label_rows IS NULL THEN 'no_label'
            WHEN distinct_rows >= 2 THEN 'conflicting_label' END AS issue,
       coalesce(num_messages, 0)::BIGINT AS num_messages,
       coalesce(num_label_rows, 0)::BIGINT AS num_label_rows
FROM both_sides
WHERE num_messages IS NULL OR num_label_rows IS NULL OR distinct_rows >= 2"""

THRESHOLD_COVERAGE_SQL = f"""WITH {_TRAIN_MESSAGES}, {_CLEAN_LABELS.strip()},
population AS (
  SELECT * FROM clean_labels
  WHERE (dialog_id, participant_index) IN (SELECT (dialog_id, participant_index) FROM train_msgs)),
grid AS (
  SELECT n::BIGINT AS num_estimates, t::DOUBLE AS consent_threshold
  FROM (VALUES (1), (2), (3), (4), (5)) a(n), (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) b(t))
SELECT g.num_estimates, g.consent_threshold,
       count(p.dialog_id)::BIGINT AS num_rows,
       count(p.dialog_id) FILTER (WHERE p.is_bot = 1)::BIGINT AS num_bots
FROM grid g LEFT JOIN population p
  ON p.num_estimates >= g.num_estimates AND p.consent >= g.consent_threshold
GROUP BY 1, 2"""

CLASS_BALANCE_SQL = f"""WITH td AS ({LABELLED_DOCUMENTS_SQL}),
counts AS (SELECT is_bot, count(*) AS n FROM td GROUP BY 1)
SELECT is_bot::BIGINT AS is_bot, n::BIGINT AS num_rows, (count(*) OVER ())::BIGINT AS num_classes,
       (sum(n) OVER () / (count(*) OVER () * n))::DOUBLE AS weight
FROM counts"""
