-- As-of enrichment rendered as user_id,event_id,age,city lines.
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
          FROM p WHERE len(f) >= 3)
SELECT a.seq, a.user_id, a.event_id, p.age, p.city,
       concat_ws(',', a.user_id, a.event_id, coalesce(p.age, 'null'), coalesce(p.city, 'null')) AS line
FROM acts a ASOF LEFT JOIN profs p ON a.user_id = p.user_id AND a.seq >= p.seq;
