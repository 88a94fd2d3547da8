WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
docs AS (SELECT doc FROM doc_lines UNION SELECT doc FROM doc_manifest),
tc AS (SELECT doc, term, count(*)::BIGINT AS cnt FROM tokens GROUP BY doc, term),
vl AS (
  SELECT list_id, min(list_name) AS list_name, count(*)::BIGINT AS n_terms,
    CASE WHEN count(*) FILTER (WHERE term IS NULL OR term = '') > 0 THEN 'null_or_empty_term'
         WHEN count(*) FILTER (WHERE NOT regexp_full_match(term, '[a-z0-9]+')) > 0 THEN 'bad_characters'
         WHEN count(DISTINCT term) < count(term) THEN 'duplicate_term'
         WHEN min(pos) <> 0 OR max(pos) <> count(*) - 1 OR count(DISTINCT pos) <> count(*) THEN 'bad_positions' END AS reason
  FROM vocab_lists GROUP BY list_id),
ve AS (SELECT v.list_id, v.pos, v.term, l.n_terms FROM vocab_lists v JOIN vl l USING (list_id) WHERE l.reason IS NULL)
SELECT l.list_id, d.doc, list(coalesce(c.cnt, 0)::BIGINT ORDER BY e.pos) AS vector
FROM docs d CROSS JOIN (SELECT DISTINCT list_id FROM ve) l JOIN ve e ON e.list_id = l.list_id
LEFT JOIN tc c ON c.doc = d.doc AND c.term = e.term GROUP BY l.list_id, d.doc
