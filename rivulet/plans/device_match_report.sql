-- Ticks per device and day, and those with a partner in their 10-second window.
WITH ticks AS (
  SELECT 'l' AS side, k, t FROM left_ticks WHERE k IS NOT NULL AND t IS NOT NULL
  UNION ALL SELECT 'r', k, t FROM right_ticks WHERE k IS NOT NULL AND t IS NOT NULL),
matched AS (
  SELECT *, EXISTS (SELECT 1 FROM ticks o
                    WHERE o.side <> x.side AND o.k = x.k AND floor(o.t / 10) = floor(x.t / 10)) AS matched
  FROM ticks x)
SELECT k, CAST(to_timestamp(t) AS DATE) AS day,
       count(*) FILTER (side = 'l')::BIGINT AS n_left, count(*) FILTER (side = 'l' AND matched)::BIGINT AS left_matched,
       count(*) FILTER (side = 'r')::BIGINT AS n_right, count(*) FILTER (side = 'r' AND matched)::BIGINT AS right_matched
FROM matched GROUP BY k, day;
