-- One row per distinct file version with its status and previous version.
WITH v AS (
  SELECT path, modified_at, count(DISTINCT line_no)::BIGINT AS n_lines,
         count(*) FILTER (WHERE line_no = 1)::BIGINT AS listed
  FROM doc_lines GROUP BY path, modified_at)
SELECT path, modified_at, n_lines,
       CASE WHEN lag(modified_at) OVER w IS NULL THEN 'new' ELSE 'changed' END AS status,
       listed, lag(modified_at) OVER w AS prev_modified_at
FROM v WINDOW w AS (PARTITION BY path ORDER BY modified_at);
