WITH valid AS (
  SELECT doc, version, line_no, split_part(line, chr(9), 1) AS term, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
  FROM stored_counts
  WHERE regexp_full_match(line, '[a-z0-9]+\t[0-9]+') AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) >= 1),
sc AS (SELECT doc, version, term, arg_max(cnt, line_no)::BIGINT AS cnt FROM valid GROUP BY ALL),
scl AS (SELECT * FROM sc WHERE (doc, version) IN (SELECT (doc, max(version)) FROM sc GROUP BY doc))
SELECT doc, version, term, cnt FROM sc
