-- Rows and readings per key and 5-second window.
SELECT k, (floor(t / 5) * 5)::BIGINT AS window_start, count(*)::BIGINT AS n_rows,
       coalesce(sum(v), 0)::BIGINT AS total_v
FROM right_ticks WHERE t IS NOT NULL GROUP BY k, window_start;
