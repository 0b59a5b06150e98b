-- Event time and 10-second window of every tick with a time.
WITH r AS (SELECT 'left' AS side, seq, k, t FROM left_ticks
           UNION ALL SELECT 'right', seq, k, t FROM right_ticks)
SELECT side, seq, k, t::BIGINT * 1000 AS event_ms, (floor(t / 10) * 10)::BIGINT AS window_start,
       (floor(t / 10) * 10 + 10)::BIGINT AS window_end
FROM r WHERE t IS NOT NULL;
