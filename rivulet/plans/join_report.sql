-- One text line per window-join pair.
SELECT l.seq AS left_seq, r.seq AS right_seq,
       '(' || l.k || ',' || l.t || ')<----->(' || r.k || ',' || r.t || ',' || coalesce(r.v::VARCHAR, 'null') || ')' AS line
FROM left_ticks l JOIN right_ticks r
  ON l.k = r.k AND floor(l.t / 10) = floor(r.t / 10);
