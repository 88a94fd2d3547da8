WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
placed AS (SELECT doc, line_no, term, row_number() OVER (PARTITION BY doc ORDER BY line_no, token_pos) AS pos FROM tokens)
SELECT h.doc, h.pos::BIGINT AS pos, h.line_no, h.term,
       coalesce(list(o.term ORDER BY o.pos) FILTER (o.pos < h.pos), []) AS before,
       coalesce(list(o.term ORDER BY o.pos) FILTER (o.pos > h.pos), []) AS after
FROM placed h LEFT JOIN placed o ON o.doc = h.doc AND o.pos BETWEEN h.pos - 5 AND h.pos + 5
WHERE h.term LIKE 'ex%' GROUP BY h.doc, h.pos, h.line_no, h.term
