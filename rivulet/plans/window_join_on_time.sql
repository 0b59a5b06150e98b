-- Window join without the late rows.
WITH r AS (SELECT 'left' AS side, seq, k, t FROM left_ticks
           UNION ALL SELECT 'right', seq, k, t FROM right_ticks),
m AS (SELECT *, max(CASE WHEN side = 'left' THEN t END) OVER w AS ml,
               max(CASE WHEN side = 'right' THEN t END) OVER w AS mr
      FROM r WINDOW w AS (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
late AS (SELECT side, seq, k, t, (floor(t / 10) * 10)::BIGINT AS window_start,
                least(ml, mr)::BIGINT AS watermark
         FROM m WHERE t IS NOT NULL AND ml IS NOT NULL AND mr IS NOT NULL
           AND least(ml, mr) >= floor(t / 10) * 10 + 10)
SELECT l.seq AS left_seq, r.seq AS right_seq, l.k, (floor(l.t / 10) * 10)::BIGINT AS window_start
FROM left_ticks l JOIN right_ticks r ON l.k = r.k AND floor(l.t / 10) = floor(r.t / 10)
WHERE l.seq NOT IN (SELECT seq FROM late WHERE side = 'left')
  AND r.seq NOT IN (SELECT seq FROM late WHERE side = 'right');
