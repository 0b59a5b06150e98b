-- Valid action rows per user.
WITH a AS (
  SELECT seq, received_at, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM action_lines),
acts AS (SELECT seq, received_at, f[1] AS user_id, f[2] AS event_id, len(f)::INT AS n_fields
         FROM a WHERE len(f) >= 2)
SELECT user_id, count(*)::BIGINT AS cnt FROM acts GROUP BY user_id;
