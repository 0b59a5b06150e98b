-- Sorted seqs of each side per key and 5-second window.
WITH r AS (SELECT 'left' AS side, seq, k, t FROM left_ticks WHERE t IS NOT NULL
           UNION ALL SELECT 'right', seq, k, t FROM right_ticks WHERE t IS NOT NULL)
SELECT k, (floor(t / 5) * 5)::BIGINT AS window_start,
       coalesce(list_sort(list(seq) FILTER (WHERE side = 'left')), []::BIGINT[]) AS left_seqs,
       coalesce(list_sort(list(seq) FILTER (WHERE side = 'right')), []::BIGINT[]) AS right_seqs
FROM r GROUP BY k, window_start;
