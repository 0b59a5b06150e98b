-- Runs of a user's profile lines with equal age and city.
WITH p AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM profile_lines),
profs AS (SELECT seq, f[1] AS user_id, f[2] AS age, f[3] AS city FROM p WHERE len(f) >= 3),
marked AS (SELECT *, lag(age) OVER w IS DISTINCT FROM age OR lag(city) OVER w IS DISTINCT FROM city AS changed
           FROM profs WINDOW w AS (PARTITION BY user_id ORDER BY seq)),
numbered AS (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY user_id ORDER BY seq) AS period FROM marked),
periods AS (SELECT user_id, min(seq) AS valid_from, any_value(age) AS age, any_value(city) AS city, count(*)::BIGINT AS n_lines
            FROM numbered GROUP BY user_id, period)
SELECT user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, age, city, n_lines
FROM periods;
