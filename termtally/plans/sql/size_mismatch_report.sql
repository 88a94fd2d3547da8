WITH dl AS (SELECT DISTINCT doc, version, line_no, text, source, written_at, ingested_at FROM doc_lines)
SELECT m.doc, m.version, m.n_bytes AS listed_bytes, coalesce(d.b, 0)::BIGINT AS delivered_bytes, coalesce(d.n, 0)::BIGINT AS n_lines
FROM (SELECT DISTINCT doc, version, n_bytes FROM doc_manifest WHERE n_bytes IS NOT NULL) m
LEFT JOIN (SELECT doc, version, sum(coalesce(octet_length(encode(text)), 0) + 1) AS b, count(*) AS n FROM dl GROUP BY ALL) d
  ON d.doc = m.doc AND d.version = m.version
WHERE m.n_bytes <> coalesce(d.b, 0)
