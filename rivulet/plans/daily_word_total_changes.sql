WITH newest AS (
  SELECT path, CAST(modified_at AS DATE) AS day, max(modified_at) AS modified_at FROM doc_lines GROUP BY 1, 2
), versions AS (
  SELECT *, lead(day) OVER (PARTITION BY path ORDER BY day) AS replaced FROM newest
), lines AS (
  SELECT DISTINCT v.path, v.day, v.replaced, d.line_no, regexp_replace(d.line, '\r$', '') AS line
  FROM versions v JOIN doc_lines d USING (path, modified_at)
), words AS (
  SELECT day, replaced, unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM lines WHERE line = '' OR rtrim(line, ' ') <> ''
), signed AS (
  SELECT day, word, 1 AS n FROM words
  UNION ALL SELECT replaced, word, -1 FROM words WHERE replaced IS NOT NULL
), changes AS (
  SELECT day, word, CAST(sum(n) AS BIGINT) AS delta FROM signed GROUP BY day, word HAVING sum(n) <> 0
)
SELECT day, word, CAST(sum(delta) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS total, delta FROM changes
