WITH valid AS (
  SELECT doc, version, line_no, split_part(line, chr(9), 1) AS term, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
  FROM stored_counts
  WHERE regexp_full_match(line, '[a-z0-9]+\t[0-9]+') AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) >= 1),
sc AS (SELECT doc, version, term, arg_max(cnt, line_no)::BIGINT AS cnt FROM valid GROUP BY ALL),
scl AS (SELECT * FROM sc WHERE (doc, version) IN (SELECT (doc, max(version)) FROM sc GROUP BY doc))
SELECT s.doc, s.stored_version, c.current_version,
  CASE WHEN c.current_version IS NULL THEN 'orphan' WHEN s.stored_version IS NULL THEN 'unreadable'
       WHEN s.stored_version < c.current_version THEN 'stale' WHEN s.stored_version > c.current_version THEN 'ahead' ELSE 'current' END AS status
FROM (SELECT r.doc, max(v.version) AS stored_version FROM (SELECT DISTINCT doc FROM stored_counts) r LEFT JOIN valid v ON v.doc = r.doc GROUP BY r.doc) s
LEFT JOIN (SELECT doc, max(version) AS current_version FROM doc_lines GROUP BY doc) c ON c.doc = s.doc
