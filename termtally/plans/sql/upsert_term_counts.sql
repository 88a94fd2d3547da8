WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
tc AS (SELECT doc, term, count(*)::BIGINT AS cnt FROM tokens GROUP BY doc, term),
valid AS (
  SELECT doc, version, line_no, split_part(line, chr(9), 1) AS term, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
  FROM stored_counts
  WHERE regexp_full_match(line, '[a-z0-9]+\t[0-9]+') AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) >= 1),
sc AS (SELECT doc, version, term, arg_max(cnt, line_no)::BIGINT AS cnt FROM valid GROUP BY ALL),
scl AS (SELECT * FROM sc WHERE (doc, version) IN (SELECT (doc, max(version)) FROM sc GROUP BY doc))
SELECT doc, term, version, cnt, origin FROM (
  SELECT t.doc, t.term, m.version, t.cnt, 'fresh' AS origin FROM tc t JOIN latest m USING (doc)
  WHERE NOT EXISTS (SELECT 1 FROM scl WHERE scl.doc = t.doc AND scl.version > m.version)
  UNION ALL
  SELECT s.doc, s.term, s.version, s.cnt, 'stored' FROM scl s
  WHERE NOT EXISTS (SELECT 1 FROM latest m WHERE m.doc = s.doc AND s.version <= m.version))
