WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
sc AS (SELECT source, term, count(*)::BIGINT AS cnt FROM tokens WHERE starts_with(term, 'ex') GROUP BY source, term)
SELECT false AS is_total, s.source,
  coalesce(list({'term': c.term, 'cnt': c.cnt} ORDER BY c.cnt DESC, c.term) FILTER (WHERE c.term IS NOT NULL), []) AS terms,
  coalesce(s.source, 'null') || ' ' || coalesce(string_agg(c.term || ', ' || c.cnt, ', ' ORDER BY c.cnt DESC, c.term), '') AS line
FROM (SELECT DISTINCT source FROM corpus) s LEFT JOIN sc c ON c.source IS NOT DISTINCT FROM s.source GROUP BY s.source
UNION ALL
SELECT true, NULL, coalesce(list({'term': term, 'cnt': cnt} ORDER BY cnt DESC, term), []),
  'Total ' || coalesce(string_agg(term || ', ' || cnt, ', ' ORDER BY cnt DESC, term), '')
FROM (SELECT term, sum(cnt)::BIGINT AS cnt FROM sc GROUP BY term)
