-- Running word totals over the first version of every path.
WITH firsts AS (SELECT path, min(modified_at) AS modified_at FROM doc_lines GROUP BY path),
cur AS (SELECT DISTINCT d.path, d.modified_at, d.line_no, d.line
        FROM doc_lines d JOIN firsts USING (path, modified_at)),
clean AS (SELECT path, modified_at, line_no, regexp_replace(line, '\r$', '') AS l FROM cur),
toks AS (SELECT path, modified_at, line_no,
                CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END AS ws
         FROM clean),
occ AS (SELECT path, modified_at, line_no, (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word
        FROM toks)
SELECT path, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY modified_at, path, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cnt
FROM occ;
