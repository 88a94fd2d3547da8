-- Ranked 'ex' terms per document plus the corpus Total row, with report lines.
WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
docs AS (SELECT doc FROM doc_lines UNION SELECT doc FROM doc_manifest),
cnt AS (SELECT doc, term, count(*)::BIGINT AS cnt FROM tokens WHERE starts_with(term, 'ex') GROUP BY doc, term),
tot AS (SELECT term, sum(cnt)::BIGINT AS cnt FROM cnt GROUP BY term),
per_doc AS (
  SELECT d.doc,
         coalesce(list({'term': c.term, 'cnt': c.cnt} ORDER BY c.cnt DESC, c.term) FILTER (WHERE c.term IS NOT NULL), []) AS terms,
         coalesce(string_agg(c.term || ', ' || c.cnt, ', ' ORDER BY c.cnt DESC, c.term), '') AS body
  FROM docs d LEFT JOIN cnt c ON c.doc = d.doc GROUP BY d.doc),
total AS (
  SELECT coalesce(list({'term': term, 'cnt': cnt} ORDER BY cnt DESC, term), []) AS terms,
         coalesce(string_agg(term || ', ' || cnt, ', ' ORDER BY cnt DESC, term), '') AS body FROM tot)
SELECT false AS is_total, doc, terms, doc || ' ' || body AS line FROM per_doc
UNION ALL
SELECT true, NULL, terms, 'Total ' || body FROM total
