WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
bg AS (
  SELECT doc, t[i] AS first, t[i + 1] AS second FROM (
    SELECT doc, t, unnest(generate_series(1, len(t) - 1)) AS i
    FROM (SELECT doc, list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+'), lambda x: lower(x)) AS t FROM corpus)
    WHERE len(t) >= 2))
SELECT doc, first, second, count(*)::BIGINT AS cnt FROM bg GROUP BY ALL
