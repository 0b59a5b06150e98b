-- Rows and summed readings per key; null keys form one group.
SELECT k, count(*)::BIGINT AS n_rows, coalesce(sum(v), 0)::BIGINT AS total_v FROM right_ticks GROUP BY k;
