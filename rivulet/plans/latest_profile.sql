-- Newest valid profile line per user.
WITH p AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
profs AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS age, f[3] AS city, len(f)::INT AS n_fields
          FROM p WHERE len(f) >= 3),
snap AS (SELECT user_id, seq, age, city
         FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM profs)
         WHERE rn = 1)
SELECT user_id, seq, age, city FROM snap;
