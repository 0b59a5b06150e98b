-- Captured offset range, gaps and resume offset per topic partition.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset")::BIGINT AS n_records,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS n_missing,
       max("offset") + 1 AS next_offset
FROM topic_records GROUP BY topic, "partition";
