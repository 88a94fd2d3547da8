WITH cl AS (SELECT doc, count(*)::BIGINT AS n_labels, count(DISTINCT lower(trim(topic)))::BIGINT AS n_topics,
  arg_min_null(lower(trim(topic)), (-epoch_us(labeled_at), lower(trim(topic)) IS NULL, lower(trim(topic)))) AS topic,
  arg_min_null(labeled_at, (-epoch_us(labeled_at), lower(trim(topic)) IS NULL, lower(trim(topic)))) AS labeled_at
  FROM doc_topics GROUP BY doc)
SELECT doc, topic, n_labels, n_topics, n_topics > 1 AS conflict, labeled_at FROM cl
