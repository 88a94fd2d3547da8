WITH pr AS (SELECT request_id, prefix, min_length,
  CASE WHEN prefix IS NULL THEN 'null_prefix' WHEN prefix = '' THEN 'empty_prefix'
       WHEN NOT regexp_full_match(prefix, '[a-z0-9]+') THEN 'bad_characters'
       WHEN min_length < 0 THEN 'bad_min_length' END AS reason FROM prefix_requests)
SELECT request_id, prefix, reason IS NULL AS valid, reason FROM pr
