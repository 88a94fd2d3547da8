WITH dl AS (SELECT DISTINCT doc, version, line_no, text, source, written_at, ingested_at FROM doc_lines)
SELECT day, term, count(*)::BIGINT AS cnt FROM (
  SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS term FROM dl)
GROUP BY ALL
