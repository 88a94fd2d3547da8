WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
docs AS (SELECT doc FROM doc_lines UNION SELECT doc FROM doc_manifest)
SELECT d.doc, CASE WHEN coalesce(c.n_lines, 0) = 0 THEN 'no_lines' WHEN c.n_readable = 0 THEN 'all_null' ELSE 'no_tokens' END AS reason,
  coalesce(c.n_lines, 0)::BIGINT AS n_lines
FROM docs d LEFT JOIN (SELECT doc, count(*) AS n_lines, count(text) AS n_readable,
   sum(len(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS n_tok FROM corpus GROUP BY doc) c ON c.doc = d.doc
WHERE coalesce(c.n_tok, 0) = 0
