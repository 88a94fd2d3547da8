WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
words AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{M}\p{Nd}]+(?:[''’][\p{L}\p{M}\p{Nd}]+)*')) AS word FROM corpus),
pieces AS (SELECT word, unnest(regexp_extract_all(word, '[A-Za-z0-9]+')) AS raw FROM words),
counted AS (SELECT lower(raw) AS term, CASE WHEN raw <> word THEN word END AS word, count(*) AS n FROM pieces GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY word IS NULL, n DESC, word) AS place, sum(n) OVER (PARTITION BY term) AS cnt,
                  sum(n) FILTER (word IS NOT NULL) OVER (PARTITION BY term) AS fragment_cnt FROM counted)
SELECT term, cnt::BIGINT AS cnt, fragment_cnt::BIGINT AS fragment_cnt, word, n::BIGINT AS word_cnt FROM ranked WHERE place = 1 AND word IS NOT NULL
