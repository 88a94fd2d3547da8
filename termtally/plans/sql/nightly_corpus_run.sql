WITH vocab AS (SELECT unnest(['the', 'be', 'to', 'of', 'and', 'a', 'in', 'that', 'have', 'i', 'it', 'for', 'not', 'on', 'with', 'he', 'as', 'you', 'do', 'at', 'this', 'but', 'his', 'by', 'from', 'they', 'we', 'say', 'her', 'she', 'or', 'an', 'will', 'my', 'one', 'all', 'would', 'there', 'their', 'what', 'so', 'up', 'out', 'if', 'about', 'who', 'get', 'which', 'go', 'me', 'when', 'make', 'can', 'like', 'time', 'no', 'just', 'him', 'know', 'take', 'people', 'into', 'year', 'your', 'good', 'some', 'could', 'them', 'see', 'other', 'than', 'then', 'now', 'look', 'only', 'come', 'its', 'over', 'think', 'also', 'back', 'after', 'use', 'two', 'how', 'our', 'work', 'first', 'well', 'way', 'even', 'new', 'want', 'because', 'any', 'these', 'give', 'day', 'most', 'us']) AS term, unnest(range(100))::INTEGER AS pos),
newest AS (SELECT doc, max(version) AS newest FROM doc_lines GROUP BY doc),
numbered AS (SELECT l.*, row_number() OVER (PARTITION BY l.doc, version, line_no) AS copy, version < newest AS old FROM doc_lines l JOIN newest m ON l.doc = m.doc),
classed AS (SELECT source, text, CASE WHEN copy > 1 THEN 'copy' WHEN old THEN 'superseded' WHEN text IS NULL THEN 'unreadable' ELSE 'clean' END AS class FROM numbered),
tokenised AS (SELECT *, CASE WHEN class = 'clean' THEN list_transform(regexp_extract_all(text, '[A-Za-z0-9]+'), lambda t: lower(t)) ELSE [] END AS toks FROM classed),
vocabulary AS (SELECT list(term) AS words FROM vocab)
SELECT source, count(*) AS n_rows, count(*) FILTER (class = 'copy') AS n_copies, count(*) FILTER (class = 'superseded') AS n_superseded,
       count(*) FILTER (class = 'unreadable') AS n_unreadable, count(*) FILTER (class = 'clean') AS n_clean, sum(len(toks))::BIGINT AS n_tokens,
       sum(len(list_filter(toks, lambda t: list_contains(words, t))))::BIGINT AS n_vocab_tokens,
       sum(len(list_filter(toks, lambda t: starts_with(t, 'ex'))))::BIGINT AS n_ex_tokens
FROM tokenised CROSS JOIN vocabulary GROUP BY source
