-- One text line per row of every 5-second pane.
WITH r AS (SELECT 'left' AS side, seq, k, t, NULL::INT AS v FROM left_ticks WHERE t IS NOT NULL
           UNION ALL SELECT 'right', seq, k, t, v FROM right_ticks WHERE t IS NOT NULL)
SELECT side, seq, k, (floor(t / 5) * 5)::BIGINT AS window_start,
       CASE WHEN side = 'left' THEN coalesce(k, 'null') || t
            ELSE coalesce(k, 'null') || t || coalesce(v::VARCHAR, 'null') END AS line
FROM r;
