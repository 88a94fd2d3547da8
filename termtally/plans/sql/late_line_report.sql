WITH dl AS (SELECT DISTINCT doc, version, line_no, text, source, written_at, ingested_at FROM doc_lines)
SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, source, count(*)::BIGINT AS n_lines,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(written_at) > 86400000000)::BIGINT AS n_late,
  floor(max(epoch_us(ingested_at) - epoch_us(written_at)) / 1000000)::BIGINT AS max_delay_s
FROM dl GROUP BY ALL
