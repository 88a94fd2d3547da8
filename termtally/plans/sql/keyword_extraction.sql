WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
tc AS (SELECT doc, term, count(*)::BIGINT AS cnt FROM tokens GROUP BY doc, term),
w AS (
  SELECT doc, term, cnt, cnt / (sum(cnt) OVER (PARTITION BY doc)) AS tf,
         ln((SELECT count(DISTINCT doc) FROM tc) / (count(*) OVER (PARTITION BY term))) AS idf FROM tc)
SELECT doc, rank::INTEGER AS rank, term, tfidf FROM (
  SELECT doc, term, (tf * idf)::DOUBLE AS tfidf, row_number() OVER (PARTITION BY doc ORDER BY tf * idf DESC, term) AS rank
  FROM w WHERE length(term) >= 3 AND NOT regexp_full_match(term, '[0-9]+')) WHERE rank <= 5
