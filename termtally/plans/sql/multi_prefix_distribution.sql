WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
tot AS (SELECT term, count(*)::BIGINT AS cnt FROM tokens GROUP BY term),
pr AS (SELECT request_id, prefix, min_length,
  CASE WHEN prefix IS NULL THEN 'null_prefix' WHEN prefix = '' THEN 'empty_prefix'
       WHEN NOT regexp_full_match(prefix, '[a-z0-9]+') THEN 'bad_characters'
       WHEN min_length < 0 THEN 'bad_min_length' END AS reason FROM prefix_requests)
SELECT request_id, term, cnt, row_number() OVER (PARTITION BY request_id ORDER BY cnt DESC, term)::BIGINT AS rank
FROM pr JOIN tot ON starts_with(tot.term, pr.prefix) AND length(tot.term) >= coalesce(pr.min_length, 0)
WHERE pr.reason IS NULL
