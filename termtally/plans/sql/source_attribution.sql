WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (SELECT doc, source, lower(unnest(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'))) AS term FROM corpus),
texts AS (SELECT row_number() OVER () AS id, doc, source, count(*) AS n FROM tokens GROUP BY doc, source),
vocab AS (SELECT unnest(['the', 'be', 'to', 'of', 'and', 'a', 'in', 'that', 'have', 'i', 'it', 'for', 'not', 'on', 'with', 'he', 'as', 'you', 'do', 'at', 'this', 'but', 'his', 'by', 'from', 'they', 'we', 'say', 'her', 'she', 'or', 'an', 'will', 'my', 'one', 'all', 'would', 'there', 'their', 'what', 'so', 'up', 'out', 'if', 'about', 'who', 'get', 'which', 'go', 'me', 'when', 'make', 'can', 'like', 'time', 'no', 'just', 'him', 'know', 'take', 'people', 'into', 'year', 'your', 'good', 'some', 'could', 'them', 'see', 'other', 'than', 'then', 'now', 'look', 'only', 'come', 'its', 'over', 'think', 'also', 'back', 'after', 'use', 'two', 'how', 'our', 'work', 'first', 'well', 'way', 'even', 'new', 'want', 'because', 'any', 'these', 'give', 'day', 'most', 'us']) AS term, unnest(range(100))::INTEGER AS pos),
filled AS (
  SELECT x.id, x.source, x.n, v.term, count(t.term) AS cnt
  FROM texts x CROSS JOIN vocab v
  LEFT JOIN tokens t ON t.doc = x.doc AND t.source IS NOT DISTINCT FROM x.source AND t.term = v.term GROUP BY ALL),
spreads AS (SELECT term, stddev_pop(cnt / n) AS spread FROM filled GROUP BY term HAVING stddev_pop(cnt / n) >= 1e-12),
feeds AS (
  SELECT source, term, sum(cnt) AS total, sum(n) AS size, count(*) AS n_texts FROM filled WHERE source IS NOT NULL GROUP BY source, term),
deltas AS (
  SELECT x.id, f.source AS feed, avg(abs(x.cnt / x.n - CASE WHEN x.source IS NOT DISTINCT FROM f.source
      THEN (f.total - x.cnt) / (f.size - x.n) ELSE f.total / f.size END) / s.spread) AS delta
  FROM filled x JOIN feeds f ON f.term = x.term JOIN spreads s ON s.term = x.term
  WHERE x.source IS DISTINCT FROM f.source OR f.n_texts > 1 GROUP BY x.id, f.source),
least AS (SELECT id, min(delta) AS least FROM deltas GROUP BY id),
best AS (SELECT d.id, min(feed) AS feed FROM deltas d JOIN least l ON l.id = d.id AND delta <= least + 1e-9 GROUP BY d.id)
SELECT x.doc, x.source, x.n::BIGINT AS n_tokens, b.feed AS nearest, d.delta
FROM texts x LEFT JOIN best b ON b.id = x.id LEFT JOIN deltas d ON d.id = b.id AND d.feed = b.feed
