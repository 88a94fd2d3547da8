-- Default-vocabulary count vector and report line for every document.
WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
docs AS (SELECT doc FROM doc_lines UNION SELECT doc FROM doc_manifest),
vocab AS (SELECT unnest(['the', 'be', 'to', 'of', 'and', 'a', 'in', 'that', 'have', 'i', 'it', 'for', 'not', 'on', 'with', 'he', 'as', 'you', 'do', 'at', 'this', 'but', 'his', 'by', 'from', 'they', 'we', 'say', 'her', 'she', 'or', 'an', 'will', 'my', 'one', 'all', 'would', 'there', 'their', 'what', 'so', 'up', 'out', 'if', 'about', 'who', 'get', 'which', 'go', 'me', 'when', 'make', 'can', 'like', 'time', 'no', 'just', 'him', 'know', 'take', 'people', 'into', 'year', 'your', 'good', 'some', 'could', 'them', 'see', 'other', 'than', 'then', 'now', 'look', 'only', 'come', 'its', 'over', 'think', 'also', 'back', 'after', 'use', 'two', 'how', 'our', 'work', 'first', 'well', 'way', 'even', 'new', 'want', 'because', 'any', 'these', 'give', 'day', 'most', 'us']) AS term, unnest(range(100))::INTEGER AS pos),
cnt AS (SELECT doc, term, count(*) AS cnt FROM tokens WHERE term IN (SELECT term FROM vocab) GROUP BY doc, term),
filled AS (
  SELECT d.doc, v.pos, coalesce(c.cnt, 0)::BIGINT AS cnt
  FROM docs d CROSS JOIN vocab v LEFT JOIN cnt c ON c.doc = d.doc AND c.term = v.term)
SELECT doc, list(cnt ORDER BY pos) AS vector,
       doc || chr(9) || string_agg(cnt::VARCHAR, ', ' ORDER BY pos) AS line
FROM filled GROUP BY doc
