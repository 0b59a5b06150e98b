-- Current lines with one trailing carriage return removed.
WITH latest AS (SELECT path, max(modified_at) AS modified_at FROM doc_lines GROUP BY path),
cur AS (SELECT DISTINCT d.path, d.modified_at, d.line_no, d.line
        FROM doc_lines d JOIN latest USING (path, modified_at)),
clean AS (SELECT regexp_replace(line, '\r$', '') AS line FROM cur)
SELECT line FROM clean;
