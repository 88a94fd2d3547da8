WITH dl AS (SELECT DISTINCT doc, version, line_no, text, source, written_at, ingested_at FROM doc_lines)
SELECT doc, version, count(*)::BIGINT AS n_lines, min(written_at) AS first_written, max(written_at) AS last_written,
  (lead(version) OVER (PARTITION BY doc ORDER BY version)) IS NULL AS is_current,
  lead(version) OVER (PARTITION BY doc ORDER BY version) AS superseded_by
FROM dl GROUP BY doc, version
