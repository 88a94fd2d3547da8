WITH vocab AS (SELECT unnest(['the', 'be', 'to', 'of', 'and', 'a', 'in', 'that', 'have', 'i', 'it', 'for', 'not', 'on', 'with', 'he', 'as', 'you', 'do', 'at', 'this', 'but', 'his', 'by', 'from', 'they', 'we', 'say', 'her', 'she', 'or', 'an', 'will', 'my', 'one', 'all', 'would', 'there', 'their', 'what', 'so', 'up', 'out', 'if', 'about', 'who', 'get', 'which', 'go', 'me', 'when', 'make', 'can', 'like', 'time', 'no', 'just', 'him', 'know', 'take', 'people', 'into', 'year', 'your', 'good', 'some', 'could', 'them', 'see', 'other', 'than', 'then', 'now', 'look', 'only', 'come', 'its', 'over', 'think', 'also', 'back', 'after', 'use', 'two', 'how', 'our', 'work', 'first', 'well', 'way', 'even', 'new', 'want', 'because', 'any', 'these', 'give', 'day', 'most', 'us']) AS term, unnest(range(100))::INTEGER AS pos),
bl AS (SELECT DISTINCT doc, version, line_no, text FROM doc_lines WHERE ingested_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
lt AS (SELECT doc, max(version) AS version FROM bl GROUP BY doc),
ac AS (SELECT doc, term, count(*) AS cnt FROM (SELECT b.doc, lower(unnest(regexp_extract_all(coalesce(b.text, ''), '[A-Za-z0-9]+'))) AS term
        FROM bl b JOIN lt USING (doc, version)) GROUP BY ALL)
SELECT m.doc, m.version, list(coalesce(c.cnt, 0)::BIGINT ORDER BY v.pos) AS vector
FROM lt m CROSS JOIN vocab v LEFT JOIN ac c ON c.doc = m.doc AND c.term = v.term GROUP BY m.doc, m.version
