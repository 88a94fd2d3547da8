WITH vocab AS (SELECT unnest(['the', 'be', 'to', 'of', 'and', 'a', 'in', 'that', 'have', 'i', 'it', 'for', 'not', 'on', 'with', 'he', 'as', 'you', 'do', 'at', 'this', 'but', 'his', 'by', 'from', 'they', 'we', 'say', 'her', 'she', 'or', 'an', 'will', 'my', 'one', 'all', 'would', 'there', 'their', 'what', 'so', 'up', 'out', 'if', 'about', 'who', 'get', 'which', 'go', 'me', 'when', 'make', 'can', 'like', 'time', 'no', 'just', 'him', 'know', 'take', 'people', 'into', 'year', 'your', 'good', 'some', 'could', 'them', 'see', 'other', 'than', 'then', 'now', 'look', 'only', 'come', 'its', 'over', 'think', 'also', 'back', 'after', 'use', 'two', 'how', 'our', 'work', 'first', 'well', 'way', 'even', 'new', 'want', 'because', 'any', 'these', 'give', 'day', 'most', 'us']) AS term, unnest(range(100))::INTEGER AS pos),
old_rows AS (SELECT DISTINCT doc, version, line_no, text FROM doc_lines WHERE ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'),
old_docs AS (SELECT doc, max(version) AS version FROM old_rows GROUP BY doc),
old_counts AS (SELECT doc, term, count(*) AS cnt FROM (
  SELECT doc, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS term FROM old_rows JOIN old_docs USING (doc, version)) GROUP BY ALL),
old_vectors AS (
  SELECT d.doc, list(coalesce(c.cnt, 0)::BIGINT ORDER BY v.pos) AS vector
  FROM old_docs d CROSS JOIN vocab v LEFT JOIN old_counts c ON c.doc = d.doc AND c.term = v.term GROUP BY d.doc),
new_rows AS (SELECT DISTINCT doc, version, line_no, text FROM doc_lines WHERE ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
new_docs AS (SELECT doc, max(version) AS version FROM new_rows GROUP BY doc),
new_counts AS (SELECT doc, term, count(*) AS cnt FROM (
  SELECT doc, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS term FROM new_rows JOIN new_docs USING (doc, version)) GROUP BY ALL),
new_vectors AS (
  SELECT d.doc, list(coalesce(c.cnt, 0)::BIGINT ORDER BY v.pos) AS vector
  FROM new_docs d CROSS JOIN vocab v LEFT JOIN new_counts c ON c.doc = d.doc AND c.term = v.term GROUP BY d.doc)
SELECT n.doc, CASE WHEN o.doc IS NULL THEN 'added' ELSE 'changed' END AS change, n.vector, o.vector AS old_vector
FROM new_vectors n LEFT JOIN old_vectors o ON o.doc = n.doc WHERE o.doc IS NULL OR o.vector <> n.vector
