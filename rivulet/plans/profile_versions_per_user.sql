-- Profile lines sent and distinct (age, city) pairs per user.
WITH p AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
profs AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS age, f[3] AS city, len(f)::INT AS n_fields
          FROM p WHERE len(f) >= 3)
SELECT user_id, count(*)::BIGINT AS n_versions, count(DISTINCT (age, city))::BIGINT AS n_distinct,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM profs GROUP BY user_id;
