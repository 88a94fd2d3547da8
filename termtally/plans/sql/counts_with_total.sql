WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
cnt AS (SELECT doc, term, count(*)::BIGINT AS cnt FROM tokens WHERE starts_with(term, 'ex') GROUP BY doc, term)
SELECT false AS is_total, doc, term, cnt FROM cnt
UNION ALL SELECT true, NULL, term, sum(cnt)::BIGINT FROM cnt GROUP BY term
