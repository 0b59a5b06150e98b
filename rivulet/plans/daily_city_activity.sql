-- First deliveries per UTC day and the city known when they arrived.
WITH a AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM action_lines),
acts AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS event_id FROM a WHERE len(f) >= 2),
firsts AS (SELECT min(seq) AS seq, arg_min(user_id, seq) AS user_id, arg_min(received_at, seq) AS received_at
           FROM acts GROUP BY event_id),
p AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
profs AS (SELECT seq, f[1] AS user_id, f[2] AS age, f[3] AS city FROM p WHERE len(f) >= 3)
SELECT CAST(f.received_at AS DATE) AS day, p.city, count(*)::BIGINT AS n_actions, count(DISTINCT f.user_id)::BIGINT AS n_users
FROM firsts f ASOF LEFT JOIN profs p ON f.user_id = p.user_id AND f.seq >= p.seq
GROUP BY day, p.city;
