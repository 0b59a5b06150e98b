-- Word totals over every line of every document.
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
clean AS (SELECT regexp_replace(line, '\r$', '') AS l FROM lines),
toks AS (SELECT CASE WHEN l = '' THEN [''] WHEN rtrim(l, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(l, ' '), ' ') END AS ws
         FROM clean)
SELECT word, count(*)::BIGINT AS cnt FROM (SELECT unnest(ws) AS word FROM toks) GROUP BY word;
