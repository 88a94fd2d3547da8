WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (SELECT doc, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS term FROM corpus),
withdrawn AS (SELECT DISTINCT doc, true AS gone FROM doc_lines WHERE source = 'legal_filings'),
counted AS (
  SELECT t.doc, term, coalesce(gone, false) AS gone, count(*) AS cnt
  FROM tokens t LEFT JOIN withdrawn w ON t.doc = w.doc GROUP BY ALL)
SELECT term, sum(cnt)::BIGINT AS cnt_before, coalesce(sum(cnt) FILTER (WHERE NOT gone), 0)::BIGINT AS cnt_after,
       count(*) AS n_docs_before, count(*) FILTER (WHERE NOT gone) AS n_docs_after
FROM counted GROUP BY term HAVING bool_or(gone)
