-- Running sum of readings per key in seq order.
SELECT seq, k, v,
       coalesce(sum(v) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS running_v
FROM right_ticks;
