"""Reference SQL (DuckDB dialect) for jobs that apply saved text models."""

from botsift.plans.dialog_sql import LABELLED_DOCUMENTS_SQL
from botsift.plans.registry_sql import SERVING_MODEL_SQL, VERSION_LINEAGE_SQL, CURRENT_ALIASES_SQL
from botsift.streaming.requests_sql import MESSAGE_LOG_SQL, VALIDATED_REQUESTS_SQL

# From texts (id, text) and model (model, term, idf, coefficient): scores (id, model, p).
_SCORES = r"""
toks AS (SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS t FROM texts),
terms AS (
  SELECT id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks),
x AS (
  SELECT id, model, term, coefficient, count(*) * idf AS x
  FROM terms JOIN model USING (term) GROUP BY id, model, term, coefficient, idf),
dots AS (SELECT id, model, sum(x * coefficient) / sqrt(sum(x * x)) AS dot FROM x GROUP BY id, model),
intercepts AS (SELECT model, coalesce(max(coefficient) FILTER (WHERE term = ''), 0) AS b FROM model GROUP BY model),
scores AS (
  SELECT id, model, 1 / (1 + exp(-(b + coalesce(dot, 0)))) AS p
  FROM texts CROSS JOIN intercepts LEFT JOIN dots USING (id, model))"""

_SERVING = f"""
model AS (
  SELECT 0 AS model, term, idf, coefficient FROM model_terms
  WHERE (name, version) IN (SELECT (name, version) FROM ({SERVING_MODEL_SQL})))"""

PARTICIPANT_BOT_SHARE_SQL = f"""WITH {_SERVING.strip()},
messages AS (SELECT DISTINCT dialog_id, participant_index, pos, coalesce(text, '') AS text FROM chat_messages),
documents AS (
  SELECT dialog_id, participant_index, string_agg(text, ' ' ORDER BY pos) AS text FROM messages GROUP BY 1, 2),
texts AS (SELECT DISTINCT text AS id, text FROM (SELECT text FROM messages UNION ALL SELECT text FROM documents)),
{_SCORES.strip()},
counts AS (
  SELECT dialog_id, participant_index, count(*) AS num_messages, count(*) FILTER (WHERE p >= 0.5) AS num_bot_messages
  FROM messages LEFT JOIN scores ON id = text GROUP BY 1, 2)
SELECT dialog_id, participant_index, num_messages, num_bot_messages, num_bot_messages / num_messages AS bot_share,
       sum(num_bot_messages) OVER d / sum(num_messages) OVER d AS dialog_bot_share,
       coalesce(p, 0) AS document_probability, (coalesce(p, 0) >= 0.5)::BIGINT AS document_is_bot
FROM counts JOIN documents USING (dialog_id, participant_index) LEFT JOIN scores ON id = text
WINDOW d AS (PARTITION BY dialog_id)"""

EXPLAINED_VERDICTS_SQL = f"""WITH {_SERVING.strip()},
messages AS (SELECT DISTINCT dialog_id, participant_index, pos, coalesce(text, '') AS text FROM chat_messages),
documents AS (
  SELECT dialog_id, participant_index, string_agg(text, ' ' ORDER BY pos) AS text FROM messages GROUP BY 1, 2),
texts AS (SELECT DISTINCT text AS id, text FROM documents),
{_SCORES.strip()},
norms AS (SELECT id, sqrt(sum(x * x)) AS norm FROM x GROUP BY id),
shares AS (
  SELECT dialog_id, participant_index, term, coefficient * x / norm AS contribution
  FROM documents JOIN x ON id = text JOIN norms USING (id))
SELECT dialog_id, participant_index,
       row_number() OVER (PARTITION BY dialog_id, participant_index ORDER BY abs(round(contribution, 6)) DESC, term) AS rank,
       term, contribution
FROM shares QUALIFY rank <= 5"""

LIVE_PARTICIPANT_SCORES_SQL = f"""WITH {_SERVING.strip()},
log AS ({MESSAGE_LOG_SQL.replace("created_at FROM log", "created_at, request_seq FROM log")}),
documents AS (
  SELECT dialog_id, participant_index, count(*) AS num_messages, max(created_at) AS last_message_at,
         string_agg(text, ' ' ORDER BY created_at, request_seq) AS text
  FROM log GROUP BY 1, 2),
texts AS (SELECT DISTINCT text AS id, text FROM documents),
{_SCORES.strip()}
SELECT dialog_id, participant_index, num_messages, last_message_at, coalesce(p, 0) AS is_bot_probability,
       (coalesce(p, 0) >= 0.5)::BIGINT AS is_bot_pred
FROM documents LEFT JOIN scores ON id = text"""

SERVING_TRAFFIC_REPORT_SQL = f"""WITH {_SERVING.strip()},
checked AS (
  SELECT received_at::DATE AS day, valid FROM ({VALIDATED_REQUESTS_SQL}) JOIN message_requests USING (request_seq)),
totals AS (SELECT day, count(*) AS num_requests, count(*) FILTER (WHERE NOT valid) AS num_invalid FROM checked GROUP BY day),
log AS (SELECT created_at::DATE AS day, text FROM ({MESSAGE_LOG_SQL})),
texts AS (SELECT DISTINCT text AS id, text FROM log),
{_SCORES.strip()},
words AS (
  SELECT id, count(*) AS n, count(*) FILTER (WHERE term IN (SELECT term FROM model)) AS known
  FROM terms WHERE term NOT LIKE '% %' GROUP BY id),
daily AS (
  SELECT day, count(*) AS num_messages, count(*) FILTER (WHERE p >= 0.5) AS num_bot_messages,
         avg(coalesce(p, 0)) AS avg_bot_probability, (sum(known) / sum(n))::DOUBLE AS known_word_share
  FROM log LEFT JOIN scores ON scores.id = text LEFT JOIN words ON words.id = text GROUP BY day)
SELECT day, num_requests, num_invalid, num_requests - num_invalid - coalesce(num_messages, 0) AS num_repeats,
       coalesce(num_messages, 0) AS num_messages, coalesce(num_bot_messages, 0) AS num_bot_messages,
       avg_bot_probability, known_word_share
FROM totals LEFT JOIN daily USING (day)"""

LIVE_MODEL_COMPARISON_SQL = f"""WITH
live AS (SELECT name, alias, version FROM ({CURRENT_ALIASES_SQL}) WHERE version_exists),
model AS (
  SELECT name || '/' || version AS model, term, idf, coefficient FROM model_terms
  WHERE (name, version) IN (SELECT (name, version) FROM live)),
documents AS (SELECT dialog_id || '/' || participant_index AS id, text_concat AS text, is_bot FROM ({LABELLED_DOCUMENTS_SQL})),
texts AS (SELECT id, text FROM documents),
{_SCORES.strip()},
s AS (
  SELECT model, is_bot AS y, p, greatest(least(p, 1 - 2.220446049250313e-16), 2.220446049250313e-16) AS q
  FROM scores JOIN documents USING (id)),
pairs AS (
  SELECT a.model, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM s a JOIN s b ON a.model = b.model AND a.y = 1 AND b.y = 0 GROUP BY a.model),
judged AS (
  SELECT model, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS logloss, avg(((p >= 0.5)::INT = y)::INT) AS accuracy,
         coalesce(2.0 * count(*) FILTER (WHERE p >= 0.5 AND y = 1)
           / nullif(count(*) FILTER (WHERE p >= 0.5) + count(*) FILTER (WHERE y = 1), 0), 0) AS f1
  FROM s GROUP BY model)
SELECT name, alias, version, (SELECT count(*) FROM documents) AS num_dialogs, logloss, accuracy,
       CASE WHEN logloss IS NOT NULL THEN coalesce(roc_auc, 0)::DOUBLE END AS roc_auc, f1::DOUBLE AS f1,
       val_logloss AS recorded_logloss
FROM live LEFT JOIN judged ON judged.model = name || '/' || version
LEFT JOIN pairs ON pairs.model = name || '/' || version
LEFT JOIN ({VERSION_LINEAGE_SQL}) USING (name, version)
WHERE (SELECT count(*) FROM documents) > 0"""
