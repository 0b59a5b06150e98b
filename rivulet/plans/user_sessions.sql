-- Each user's first deliveries, cut where more than 30 minutes lie between two.
WITH a AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM action_lines),
acts AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS event_id FROM a WHERE len(f) >= 2),
firsts AS (SELECT min(seq) AS seq, arg_min(user_id, seq) AS user_id, arg_min(received_at, seq) AS received_at
           FROM acts GROUP BY event_id),
gaps AS (SELECT *, received_at - lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at, seq) AS gap FROM firsts),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                       OVER (PARTITION BY user_id ORDER BY received_at, seq) AS session FROM gaps)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*)::BIGINT AS n_actions
FROM numbered GROUP BY user_id, session;
