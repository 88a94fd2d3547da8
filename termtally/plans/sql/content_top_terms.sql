WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
tot AS (SELECT term, count(*)::BIGINT AS cnt FROM tokens GROUP BY term)
SELECT rank::INTEGER AS rank, term, cnt FROM (
  SELECT term, cnt, row_number() OVER (ORDER BY cnt DESC, term) AS rank FROM tot
  WHERE term NOT IN (SELECT term FROM vocab_lists WHERE list_id = 1 AND term IS NOT NULL)) WHERE rank <= 100
