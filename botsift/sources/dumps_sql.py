"""Reference SQL (DuckDB dialect) for dialog-dump ingestion."""

_FILES = r"""
files AS (
  SELECT dump_id, file_name, split, exported_at,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM dialog_dumps),
dialogs AS (
  SELECT f.dump_id, f.split, f.exported_at, e.key AS dialog_id, e.value AS msgs
  FROM files f, json_each(f.j) e WHERE f.j IS NOT NULL),
messages AS (
  SELECT d.dump_id, d.split, d.exported_at, d.dialog_id, m.key::BIGINT AS pos, m.value AS m
  FROM dialogs d, json_each(d.msgs) m WHERE json_type(d.msgs) = 'ARRAY'),
bad AS (
  SELECT dump_id FROM files WHERE j IS NULL
  UNION SELECT dump_id FROM dialogs WHERE json_type(msgs) <> 'ARRAY'
  UNION SELECT dump_id FROM messages
  WHERE json_type(m) <> 'OBJECT'
     OR NOT coalesce(json_type(m -> 'participant_index') IN ('UBIGINT', 'BIGINT')
                     OR (json_type(m -> 'participant_index') = 'VARCHAR'
                         AND regexp_full_match(m ->> 'participant_index', '-?[0-9]+')), false)),
chosen AS (
  SELECT dialog_id, arg_max(dump_id, (exported_at, dump_id)) AS dump_id
  FROM dialogs WHERE dump_id NOT IN (SELECT dump_id FROM bad) GROUP BY dialog_id)"""

INGESTED_MESSAGES_SQL = f"""WITH {_FILES.strip()}
SELECT m.dialog_id, m.split, m.pos,
       TRY_CAST(m.m ->> 'message' AS BIGINT) AS message,
       TRY_CAST(m.m ->> 'participant_index' AS BIGINT) AS participant_index,
       coalesce(m.m ->> 'text', '') AS text
FROM messages m JOIN chosen c USING (dialog_id, dump_id)"""

FLAT_PROPERTIES_SQL = f"""WITH {_FILES.strip()}
SELECT m.dialog_id, m.split, m.pos,
       m.m ->> 'message' AS message, m.m ->> 'participant_index' AS participant_index,
       m.m ->> 'text' AS text, m.m ->> 'lang' AS lang
FROM messages m JOIN chosen c USING (dialog_id, dump_id)"""

QUARANTINED_FILES_SQL = f"""WITH {_FILES.strip()}
SELECT dump_id FROM bad"""
