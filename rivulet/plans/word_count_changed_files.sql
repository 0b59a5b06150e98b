-- Word totals over every distinct file version, each read once in full.
WITH cur AS (SELECT DISTINCT path, modified_at, line_no, line FROM doc_lines),
clean AS (SELECT path, modified_at, line_no, regexp_replace(line, '\r$', '') AS l FROM cur),
toks AS (SELECT path, modified_at, line_no,
                CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END AS ws
         FROM clean),
occ AS (SELECT path, modified_at, line_no, (generate_subscripts(ws, 1) - 1)::INT AS pos, unnest(ws) AS word
        FROM toks)
SELECT word, count(*)::BIGINT AS cnt FROM occ GROUP BY word;
