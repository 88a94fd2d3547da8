WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus))
SELECT day, term, cnt, mean, cnt / mean AS ratio FROM (
  SELECT day, term, cnt::BIGINT AS cnt, (sum(cnt) OVER (PARTITION BY term) / (SELECT count(DISTINCT (written_at AT TIME ZONE 'UTC')::DATE) FROM corpus))::DOUBLE AS mean
  FROM (SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, term, count(*) AS cnt FROM tokens GROUP BY ALL))
WHERE cnt >= 20 AND cnt >= 5 * mean
