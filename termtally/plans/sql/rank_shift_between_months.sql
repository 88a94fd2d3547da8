WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
m AS (SELECT term, count(*) FILTER (WHERE strftime(written_at AT TIME ZONE 'UTC', '%Y-%m') = '2026-01') AS a,
              count(*) FILTER (WHERE strftime(written_at AT TIME ZONE 'UTC', '%Y-%m') = '2026-02') AS b FROM tokens GROUP BY term),
ra AS (SELECT * FROM (SELECT term, row_number() OVER (ORDER BY a DESC, term) AS r FROM m WHERE a > 0) WHERE r <= 1000),
rb AS (SELECT * FROM (SELECT term, row_number() OVER (ORDER BY b DESC, term) AS r FROM m WHERE b > 0) WHERE r <= 1000)
SELECT term, ra.r::INTEGER AS rank_jan, rb.r::INTEGER AS rank_feb, coalesce(m.a, 0)::BIGINT AS cnt_jan, coalesce(m.b, 0)::BIGINT AS cnt_feb,
  (ra.r - rb.r)::INTEGER AS shift
FROM (SELECT term FROM ra UNION SELECT term FROM rb) t LEFT JOIN ra USING (term) LEFT JOIN rb USING (term) LEFT JOIN m USING (term)
