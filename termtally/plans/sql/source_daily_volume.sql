WITH dl AS (SELECT DISTINCT doc, version, line_no, text, source, written_at, ingested_at FROM doc_lines)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, source, count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_null_text,
  sum(len(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+')))::BIGINT AS n_tokens, count(DISTINCT doc)::BIGINT AS n_docs
FROM dl GROUP BY ALL
