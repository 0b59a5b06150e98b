-- First delivery of each event id, with its UTC day.
WITH a AS (
  SELECT seq, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM action_lines
)
SELECT f[2] AS event_id, CAST(arg_min(received_at, seq) AS DATE) AS day, min(seq) AS seq,
       arg_min(received_at, seq) AS received_at, arg_min(f[1], seq) AS user_id
FROM a WHERE len(f) >= 2 GROUP BY f[2];
