-- Per user: actions, actions before the first profile, first profile seq.
WITH a AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM action_lines),
acts AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS event_id, len(f)::INT AS n_fields
         FROM a WHERE len(f) >= 2),
p AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
profs AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS age, f[3] AS city, len(f)::INT AS n_fields
          FROM p WHERE len(f) >= 3),
firsts AS (SELECT user_id, min(seq) AS first_profile_seq FROM profs GROUP BY user_id)
SELECT a.user_id, count(*)::BIGINT AS n_actions,
       count(*) FILTER (WHERE f.first_profile_seq IS NULL OR f.first_profile_seq > a.seq)::BIGINT AS n_missed,
       min(f.first_profile_seq) AS first_profile_seq
FROM acts a LEFT JOIN firsts f USING (user_id) GROUP BY a.user_id;
