WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
counted AS (SELECT term, count(*) AS cnt FROM tokens WHERE regexp_full_match(term, '[a-z]{5,}') GROUP BY term),
near AS (
  SELECT a.term, a.cnt, b.term AS correction, b.cnt AS correction_cnt,
         row_number() OVER (PARTITION BY a.term ORDER BY b.cnt DESC, b.term) AS place
  FROM counted a JOIN counted b ON b.cnt >= 100 * a.cnt AND abs(len(a.term) - len(b.term)) <= 1
  WHERE damerau_levenshtein(a.term, b.term) = 1)
SELECT term, cnt, correction, correction_cnt FROM near WHERE place = 1
