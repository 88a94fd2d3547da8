WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
counted AS (SELECT source, term, count(*) AS a FROM tokens GROUP BY source, term),
both_sides AS (
  SELECT source, term, a, sum(a) OVER (PARTITION BY term) - a AS b, sum(a) OVER (PARTITION BY source) AS n1,
         sum(a) OVER () - sum(a) OVER (PARTITION BY source) AS n2 FROM counted),
scored AS (
  SELECT *, 2 * (a * ln(a * (n1 + n2)::DOUBLE / (n1 * (a + b)))
                 + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (n1 + n2)::DOUBLE / (n2 * (a + b))) END) AS score FROM both_sides)
SELECT source, term, a::BIGINT AS cnt, b::BIGINT AS rest_cnt, score FROM scored
WHERE score >= 10.83 AND (b = 0 OR a::DOUBLE / n1 > b::DOUBLE / n2)
