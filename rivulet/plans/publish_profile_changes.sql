WITH valid AS (
  SELECT seq, CAST(received_at AS DATE) AS day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profile_lines
), newest AS (
  SELECT day, f[1] AS user_id, arg_max(struct_pack(age := f[2], city := f[3]), seq) AS profile, max(seq) AS seq
  FROM valid WHERE len(f) >= 3 GROUP BY 1, 2
), compared AS (
  SELECT *, lag(profile) OVER (PARTITION BY user_id ORDER BY day) AS before FROM newest
)
SELECT day, encode(user_id) AS key, encode(user_id || ',' || profile.age || ',' || profile.city) AS value
FROM compared WHERE before IS DISTINCT FROM profile
