WITH dl AS (SELECT DISTINCT doc, version, line_no, text, source, written_at, ingested_at FROM doc_lines),
vt AS (SELECT doc, version, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS term FROM dl),
vc AS (SELECT doc, version, term, count(*) AS cnt FROM vt GROUP BY ALL),
pairs AS (SELECT * FROM (SELECT doc, version, lag(version) OVER (PARTITION BY doc ORDER BY version) AS prev FROM (SELECT DISTINCT doc, version FROM dl)) WHERE prev IS NOT NULL)
SELECT doc, version, term, coalesce(o.cnt, 0)::BIGINT AS old_cnt, coalesce(n.cnt, 0)::BIGINT AS new_cnt,
  (coalesce(n.cnt, 0) - coalesce(o.cnt, 0))::BIGINT AS delta
FROM (SELECT c.doc, c.version, c.term, c.cnt FROM vc c JOIN pairs p ON c.doc = p.doc AND c.version = p.version) n
FULL JOIN (SELECT c.doc, p.version, c.term, c.cnt FROM vc c JOIN pairs p ON c.doc = p.doc AND c.version = p.prev) o USING (doc, version, term)
WHERE coalesce(n.cnt, 0) <> coalesce(o.cnt, 0)
