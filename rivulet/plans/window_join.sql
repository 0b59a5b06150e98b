-- Left-right pairs with equal key in the same 10-second window.
SELECT l.seq AS left_seq, r.seq AS right_seq, l.k, (floor(l.t / 10) * 10)::BIGINT AS window_start,
       l.t AS left_t, r.t AS right_t, r.v
FROM left_ticks l JOIN right_ticks r
  ON l.k = r.k AND floor(l.t / 10) = floor(r.t / 10);
