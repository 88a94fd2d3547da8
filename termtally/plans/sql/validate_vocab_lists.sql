WITH vl AS (
  SELECT list_id, min(list_name) AS list_name, count(*)::BIGINT AS n_terms,
    CASE WHEN count(*) FILTER (WHERE term IS NULL OR term = '') > 0 THEN 'null_or_empty_term'
         WHEN count(*) FILTER (WHERE NOT regexp_full_match(term, '[a-z0-9]+')) > 0 THEN 'bad_characters'
         WHEN count(DISTINCT term) < count(term) THEN 'duplicate_term'
         WHEN min(pos) <> 0 OR max(pos) <> count(*) - 1 OR count(DISTINCT pos) <> count(*) THEN 'bad_positions' END AS reason
  FROM vocab_lists GROUP BY list_id),
ve AS (SELECT v.list_id, v.pos, v.term, l.n_terms FROM vocab_lists v JOIN vl l USING (list_id) WHERE l.reason IS NULL)
SELECT list_id, list_name, n_terms, reason IS NULL AS valid, reason FROM vl
