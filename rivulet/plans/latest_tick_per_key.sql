-- Last right tick per non-null key by seq, all fields from that row.
SELECT k, seq, t, v
FROM (SELECT k, seq, t, v, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn
      FROM right_ticks WHERE k IS NOT NULL)
WHERE rn = 1;
