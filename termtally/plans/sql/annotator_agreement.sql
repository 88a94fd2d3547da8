WITH lb AS (SELECT doc, annotator, lower(trim(topic)) AS topic FROM doc_topics WHERE topic IS NOT NULL AND annotator IS NOT NULL)
SELECT annotator, count(*)::BIGINT AS n_labels,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lb o WHERE o.doc = l.doc AND o.annotator <> l.annotator))::BIGINT AS n_shared,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lb o WHERE o.doc = l.doc AND o.annotator <> l.annotator AND o.topic = l.topic))::BIGINT AS n_agree,
  (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lb o WHERE o.doc = l.doc AND o.annotator <> l.annotator AND o.topic = l.topic))
   / nullif(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lb o WHERE o.doc = l.doc AND o.annotator <> l.annotator)), 0))::DOUBLE AS agreement
FROM lb l GROUP BY annotator
