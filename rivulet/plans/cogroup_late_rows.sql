-- Ticks a zero-delay watermark over both inputs drops as late (5-second windows).
WITH r AS (SELECT 'left' AS side, seq, k, t FROM left_ticks
           UNION ALL SELECT 'right', seq, k, t FROM right_ticks),
m AS (SELECT *, max(CASE WHEN side = 'left' THEN t END) OVER w AS ml,
               max(CASE WHEN side = 'right' THEN t END) OVER w AS mr
      FROM r WINDOW w AS (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
late AS (SELECT side, seq, k, t, (floor(t / 5) * 5)::BIGINT AS window_start,
                least(ml, mr)::BIGINT AS watermark
         FROM m WHERE t IS NOT NULL AND ml IS NOT NULL AND mr IS NOT NULL
           AND least(ml, mr) >= floor(t / 5) * 5 + 5)
SELECT * FROM late;
