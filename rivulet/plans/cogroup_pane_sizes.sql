-- Left and right rows per 5-second pane and the pairs a join would give.
WITH r AS (SELECT 'left' AS side, k, t FROM left_ticks WHERE t IS NOT NULL
           UNION ALL SELECT 'right', k, t FROM right_ticks WHERE t IS NOT NULL)
SELECT k, (floor(t / 5) * 5)::BIGINT AS window_start,
       count(*) FILTER (WHERE side = 'left')::BIGINT AS n_left,
       count(*) FILTER (WHERE side = 'right')::BIGINT AS n_right,
       CASE WHEN k IS NULL THEN 0
            ELSE count(*) FILTER (WHERE side = 'left') * count(*) FILTER (WHERE side = 'right') END::BIGINT AS n_pairs
FROM r GROUP BY k, window_start;
