WITH valid AS (
  SELECT doc, version, line_no, split_part(line, chr(9), 1) AS term, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
  FROM stored_counts
  WHERE regexp_full_match(line, '[a-z0-9]+\t[0-9]+') AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) >= 1),
sc AS (SELECT doc, version, term, arg_max(cnt, line_no)::BIGINT AS cnt FROM valid GROUP BY ALL),
scl AS (SELECT * FROM sc WHERE (doc, version) IN (SELECT (doc, max(version)) FROM sc GROUP BY doc))
SELECT false AS is_total, d.doc,
  coalesce(list({'term': s.term, 'cnt': s.cnt} ORDER BY s.cnt DESC, s.term) FILTER (WHERE s.term IS NOT NULL), []) AS terms,
  d.doc || ' ' || coalesce(string_agg(s.term || ', ' || s.cnt, ', ' ORDER BY s.cnt DESC, s.term), '') AS line
FROM (SELECT DISTINCT doc FROM stored_counts) d LEFT JOIN (SELECT * FROM scl WHERE starts_with(term, 'ex')) s ON s.doc = d.doc GROUP BY d.doc
UNION ALL
SELECT true, NULL, coalesce(list({'term': term, 'cnt': cnt} ORDER BY cnt DESC, term), []),
  'Total ' || coalesce(string_agg(term || ', ' || cnt, ', ' ORDER BY cnt DESC, term), '')
FROM (SELECT term, sum(cnt)::BIGINT AS cnt FROM scl WHERE starts_with(term, 'ex') GROUP BY term)
