-- Actions that came before their user's first profile, with that profile.
WITH a AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM action_lines),
acts AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS event_id FROM a WHERE len(f) >= 2),
p AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
profs AS (SELECT seq, f[1] AS user_id, f[2] AS age, f[3] AS city FROM p WHERE len(f) >= 3),
firsts AS (SELECT * FROM profs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1)
SELECT acts.seq, user_id, event_id, f.seq AS profile_seq, age, city,
       user_id || ',' || event_id || ',' || age || ',' || city AS line
FROM acts JOIN firsts f USING (user_id) WHERE f.seq > acts.seq;
