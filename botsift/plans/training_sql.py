"""Reference SQL (DuckDB dialect) for the text-feature jobs."""

from botsift.plans.dialog_sql import LABELLED_DOCUMENTS_SQL

# Tokens: maximal runs of two or more letters, digits or underscores after
# lower-casing; terms: tokens plus adjacent pairs joined by one space.
_TERMS = r"""
toks AS (
  SELECT dialog_id, participant_index,
         regexp_extract_all(lower(text_concat), '[\p{L}\p{N}_]{2,}') AS t
  FROM docs),
terms AS (
  SELECT dialog_id, participant_index, unnest(
           t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM toks),
counts AS (
  SELECT dialog_id, participant_index, term, count(*)::BIGINT AS count
  FROM terms GROUP BY 1, 2, 3)"""

_ALL_DOCS = """
docs AS (
  SELECT dialog_id, participant_index, string_agg(coalesce(text, ''), ' ' ORDER BY pos) AS text_concat
  FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY 1, 2)"""

TEXT_NGRAMS_SQL = f"WITH {_ALL_DOCS.strip()}, {_TERMS.strip()} SELECT * FROM counts"

_VOCABULARY = f"""
docs AS (SELECT dialog_id, participant_index, text_concat FROM ({LABELLED_DOCUMENTS_SQL})),
{_TERMS.strip()},
n AS (SELECT count(*) AS n FROM docs),
stats AS (SELECT term, count(*)::BIGINT AS df, sum(count)::BIGINT AS tf FROM counts GROUP BY term),
kept AS (SELECT * FROM stats WHERE df >= 2 ORDER BY tf DESC, term LIMIT 40000),
vocab AS (
  SELECT term, df, tf, ln((1 + n.n) / (1 + df)) + 1 AS idf,
         (row_number() OVER (ORDER BY term) - 1)::BIGINT AS term_index
  FROM kept, n)"""

VOCABULARY_SQL = f"WITH {_VOCABULARY.strip()} SELECT * FROM vocab"

TFIDF_SQL = f"""WITH {_VOCABULARY.strip()},
all_docs AS (
  SELECT dialog_id, participant_index, string_agg(coalesce(text, ''), ' ' ORDER BY pos) AS text_concat
  FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY 1, 2),
all_toks AS (
  SELECT dialog_id, participant_index,
         regexp_extract_all(lower(text_concat), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t
  FROM all_docs),
all_terms AS (
  SELECT dialog_id, participant_index, unnest(
           t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term
  FROM all_toks),
raw AS (
  SELECT a.dialog_id, a.participant_index, a.term, v.term_index, count(*) * v.idf AS raw
  FROM all_terms a JOIN vocab v USING (term)
  GROUP BY a.dialog_id, a.participant_index, a.term, v.term_index, v.idf)
SELECT dialog_id, participant_index, term, term_index,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY dialog_id, participant_index)) AS weight
FROM raw"""
