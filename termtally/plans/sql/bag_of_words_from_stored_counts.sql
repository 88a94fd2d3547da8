WITH vocab AS (SELECT unnest(['the', 'be', 'to', 'of', 'and', 'a', 'in', 'that', 'have', 'i', 'it', 'for', 'not', 'on', 'with', 'he', 'as', 'you', 'do', 'at', 'this', 'but', 'his', 'by', 'from', 'they', 'we', 'say', 'her', 'she', 'or', 'an', 'will', 'my', 'one', 'all', 'would', 'there', 'their', 'what', 'so', 'up', 'out', 'if', 'about', 'who', 'get', 'which', 'go', 'me', 'when', 'make', 'can', 'like', 'time', 'no', 'just', 'him', 'know', 'take', 'people', 'into', 'year', 'your', 'good', 'some', 'could', 'them', 'see', 'other', 'than', 'then', 'now', 'look', 'only', 'come', 'its', 'over', 'think', 'also', 'back', 'after', 'use', 'two', 'how', 'our', 'work', 'first', 'well', 'way', 'even', 'new', 'want', 'because', 'any', 'these', 'give', 'day', 'most', 'us']) AS term, unnest(range(100))::INTEGER AS pos),
valid AS (
  SELECT doc, version, line_no, split_part(line, chr(9), 1) AS term, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
  FROM stored_counts
  WHERE regexp_full_match(line, '[a-z0-9]+\t[0-9]+') AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) >= 1),
sc AS (SELECT doc, version, term, arg_max(cnt, line_no)::BIGINT AS cnt FROM valid GROUP BY ALL),
scl AS (SELECT * FROM sc WHERE (doc, version) IN (SELECT (doc, max(version)) FROM sc GROUP BY doc))
SELECT d.doc, any_value(v.version) AS version, list(coalesce(s.cnt, 0)::BIGINT ORDER BY vocab.pos) AS vector,
  d.doc || chr(9) || string_agg(coalesce(s.cnt, 0)::VARCHAR, ', ' ORDER BY vocab.pos) AS line
FROM (SELECT DISTINCT doc FROM stored_counts) d CROSS JOIN vocab
LEFT JOIN (SELECT doc, max(version) AS version FROM sc GROUP BY doc) v ON v.doc = d.doc
LEFT JOIN scl s ON s.doc = d.doc AND s.term = vocab.term GROUP BY d.doc
