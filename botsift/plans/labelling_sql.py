"""Reference SQL (DuckDB dialect) for the jobs that guide labelling."""

from botsift.plans.serving_sql import _SCORES, _SERVING
from botsift.sources.dumps_sql import INGESTED_MESSAGES_SQL

MESSAGES_UNTIL_VERDICT_SQL = f"""WITH {_SERVING.strip()},
messages AS (SELECT DISTINCT dialog_id, participant_index, pos, coalesce(text, '') AS text FROM chat_messages),
prefixes AS (
  SELECT dialog_id, participant_index, row_number() OVER w AS k, string_agg(text, ' ') OVER w AS text
  FROM messages
  WINDOW w AS (PARTITION BY dialog_id, participant_index ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
texts AS (SELECT dialog_id || '/' || participant_index || '/' || k AS id, text FROM prefixes),
{_SCORES.strip()},
judged AS (
  SELECT dialog_id, participant_index, k, coalesce(p, 0) AS p, max(k) OVER (PARTITION BY dialog_id, participant_index) AS n
  FROM prefixes LEFT JOIN scores ON id = dialog_id || '/' || participant_index || '/' || k),
final AS (SELECT dialog_id, participant_index, p AS final_probability FROM judged WHERE k = n)
SELECT dialog_id, participant_index, max(k) AS num_messages, min(k) FILTER (WHERE p >= 0.5) AS flagged_after,
       coalesce(max(k) FILTER (WHERE (p >= 0.5) <> (final_probability >= 0.5)), 0) + 1 AS settled_after,
       any_value(final_probability) AS final_probability
FROM judged JOIN final USING (dialog_id, participant_index) GROUP BY 1, 2"""

PARTICIPANTS_TO_LABEL_SQL = f"""WITH {_SERVING.strip()},
new_messages AS (
  SELECT * FROM ({INGESTED_MESSAGES_SQL}) m WHERE split = 'train' AND NOT EXISTS (
    FROM participant_labels l WHERE l.dialog_id = m.dialog_id AND l.participant_index = m.participant_index)),
documents AS (
  SELECT dialog_id, participant_index, count(*) AS num_messages, string_agg(text, ' ' ORDER BY pos) AS text
  FROM new_messages GROUP BY 1, 2),
texts AS (SELECT DISTINCT text AS id, text FROM documents),
{_SCORES.strip()}
SELECT dialog_id, participant_index, num_messages, coalesce(p, 0) AS is_bot_probability,
       row_number() OVER (ORDER BY round(abs(coalesce(p, 0) - 0.5), 6), dialog_id, participant_index) AS priority
FROM documents LEFT JOIN scores ON id = text"""
