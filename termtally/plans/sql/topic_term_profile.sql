WITH latest AS (SELECT doc, max(version) AS version FROM doc_lines GROUP BY doc),
corpus AS (
  SELECT DISTINCT l.doc, l.version, l.line_no, l.text, l.source, l.written_at, l.ingested_at
  FROM doc_lines l JOIN latest m ON l.doc = m.doc AND l.version = m.version),
tokens AS (
  SELECT doc, line_no, source, written_at, unnest(generate_series(1, len(t))) AS token_pos, lower(unnest(t)) AS term
  FROM (SELECT *, regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9]+') AS t FROM corpus)),
tc AS (SELECT doc, term, count(*)::BIGINT AS cnt FROM tokens GROUP BY doc, term),
cl AS (SELECT doc, count(*)::BIGINT AS n_labels, count(DISTINCT lower(trim(topic)))::BIGINT AS n_topics,
  arg_min_null(lower(trim(topic)), (-epoch_us(labeled_at), lower(trim(topic)) IS NULL, lower(trim(topic)))) AS topic,
  arg_min_null(labeled_at, (-epoch_us(labeled_at), lower(trim(topic)) IS NULL, lower(trim(topic)))) AS labeled_at
  FROM doc_topics GROUP BY doc)
SELECT topic, rank::INTEGER AS rank, term, cnt, n_docs FROM (
  SELECT topic, term, sum(cnt)::BIGINT AS cnt, count(*)::BIGINT AS n_docs, row_number() OVER (PARTITION BY topic ORDER BY sum(cnt) DESC, term) AS rank
  FROM tc JOIN (SELECT doc, topic FROM cl WHERE topic IS NOT NULL) USING (doc) GROUP BY topic, term) WHERE rank <= 20
