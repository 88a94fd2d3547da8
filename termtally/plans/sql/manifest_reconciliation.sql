SELECT doc, listed_version, delivered_version, coalesce(n_lines, 0)::BIGINT AS n_lines, listed_bytes,
  CASE WHEN listed_version IS NULL THEN 'unlisted'
       WHEN delivered_version IS NULL AND listed_bytes = 0 THEN 'empty'
       WHEN delivered_version IS NULL THEN 'missing'
       WHEN delivered_version < listed_version THEN 'stale'
       WHEN delivered_version > listed_version THEN 'ahead' ELSE 'ok' END AS status
FROM (SELECT doc, max(version) AS listed_version, arg_max(n_bytes, version) AS listed_bytes
      FROM (SELECT DISTINCT * FROM doc_manifest) GROUP BY doc) l
FULL JOIN (SELECT doc, max(version) AS delivered_version, arg_max(n, version) AS n_lines
      FROM (SELECT doc, version, count(DISTINCT line_no) AS n FROM doc_lines GROUP BY ALL) GROUP BY doc) d USING (doc)
