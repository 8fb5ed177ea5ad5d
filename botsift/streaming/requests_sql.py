"""Reference SQL (DuckDB dialect) for request validation and the message log."""

_PARSED = r"""
parsed AS (
  SELECT request_seq, received_at, j,
         CASE WHEN j IS NULL THEN 'body is not valid JSON'
              WHEN json_type(j) <> 'OBJECT' THEN 'body is not a JSON object'
              WHEN coalesce(json_type(j -> 'text'), '') <> 'VARCHAR' THEN 'text is missing or not a string'
              WHEN NOT (coalesce(json_type(j -> 'dialog_id'), '') = 'VARCHAR' AND regexp_full_match(
                j ->> 'dialog_id', '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}'))
                THEN 'dialog_id is not a version-4 UUID'
              WHEN NOT (coalesce(json_type(j -> 'id'), '') = 'VARCHAR' AND regexp_full_match(
                j ->> 'id', '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}'))
                THEN 'id is not a version-4 UUID'
              WHEN NOT coalesce(json_type(j -> 'participant_index') IN ('UBIGINT', 'BIGINT')
                        OR (json_type(j -> 'participant_index') = 'VARCHAR'
                            AND regexp_full_match(j ->> 'participant_index', '[+-]?[0-9]+')), false)
                THEN 'participant_index is not an integer'
         END AS error
  FROM (SELECT request_seq, received_at,
               CASE WHEN json_valid(body) THEN body::JSON END AS j FROM message_requests)),
checked AS (
  SELECT request_seq, received_at, error IS NULL AS valid, error,
         CASE WHEN error IS NULL THEN j ->> 'text' END AS text,
         CASE WHEN error IS NULL THEN lower(j ->> 'dialog_id') END AS dialog_id,
         CASE WHEN error IS NULL THEN lower(j ->> 'id') END AS id,
         CASE WHEN error IS NULL THEN TRY_CAST(j ->> 'participant_index' AS BIGINT) END AS participant_index
  FROM parsed)"""

VALIDATED_REQUESTS_SQL = f"""WITH {_PARSED.strip()}
SELECT request_seq, valid, error, text, dialog_id, id, participant_index FROM checked"""

_LOG = f"""{_PARSED.strip()},
log AS (
  SELECT id, arg_min(text, request_seq) AS text, arg_min(dialog_id, request_seq) AS dialog_id,
         arg_min(participant_index, request_seq) AS participant_index,
         arg_min(received_at, request_seq) AS created_at, min(request_seq) AS request_seq
  FROM checked WHERE valid GROUP BY id)"""

MESSAGE_LOG_SQL = f"WITH {_LOG} SELECT id, text, dialog_id, participant_index, created_at FROM log"

DIALOG_HISTORY_SQL = f"""WITH {_LOG}
SELECT dialog_id, count(*)::BIGINT AS num_messages,
       list({{'text': text, 'participant_index': participant_index}} ORDER BY created_at, request_seq) AS history
FROM log GROUP BY dialog_id"""

REPEATED_TEXTS_SQL = f"""WITH {_PARSED.strip()}
SELECT text, count(*)::BIGINT AS num_requests, count(DISTINCT dialog_id)::BIGINT AS num_dialogs,
       count(DISTINCT id)::BIGINT AS num_ids
FROM checked WHERE valid GROUP BY text HAVING count(DISTINCT dialog_id) >= 2"""
