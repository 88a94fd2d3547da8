SELECT doc, version, count(*)::BIGINT AS n_lines, sum(n)::BIGINT AS n_rows, (sum(n) - count(*))::BIGINT AS n_extra,
  count(*) FILTER (WHERE n > 1)::BIGINT AS n_dup_lines
FROM (SELECT doc, version, line_no, count(*) AS n FROM doc_lines GROUP BY ALL) GROUP BY doc, version HAVING count(*) FILTER (WHERE n > 1) > 0
