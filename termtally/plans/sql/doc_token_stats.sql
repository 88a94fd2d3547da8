WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
docs AS (SELECT doc FROM doc_lines UNION SELECT doc FROM doc_manifest)
SELECT d.doc, coalesce(l.n_lines, 0)::BIGINT AS n_lines, coalesce(l.n_null_lines, 0)::BIGINT AS n_null_lines,
  coalesce(l.n_chars, 0)::BIGINT AS n_chars, coalesce(t.n_tokens, 0)::BIGINT AS n_tokens,
  coalesce(t.n_terms, 0)::BIGINT AS n_terms, coalesce(t.max_len, 0)::INTEGER AS max_token_len
FROM docs d
LEFT JOIN (SELECT doc, count(*) AS n_lines, count(*) FILTER (WHERE text IS NULL) AS n_null_lines, sum(length(text)) AS n_chars FROM corpus GROUP BY doc) l ON l.doc = d.doc
LEFT JOIN (SELECT doc, count(*) AS n_tokens, count(DISTINCT term) AS n_terms, max(length(term)) AS max_len FROM tokens GROUP BY doc) t ON t.doc = d.doc
