WITH records AS (
  SELECT DISTINCT topic, partition, "offset", CAST(timestamp AS DATE) AS day FROM topic_records
), tops AS (
  SELECT topic, partition, day, max("offset") + 1 AS top FROM records GROUP BY ALL
), ends AS (
  SELECT topic, partition, day, max(top) OVER (PARTITION BY topic, partition ORDER BY day) AS to_offset FROM tops
), ranges AS (
  SELECT *, coalesce(lag(to_offset) OVER (PARTITION BY topic, partition ORDER BY day),
    (SELECT min(r."offset") FROM records r WHERE r.topic = ends.topic AND r.partition = ends.partition)) AS from_offset
  FROM ends
)
SELECT g.day, g.topic, g.partition, from_offset, to_offset, count(*) AS n_records,
  to_offset - from_offset - count(*) AS n_missing
FROM ranges g JOIN records r
  ON r.topic = g.topic AND r.partition = g.partition AND r."offset" >= from_offset AND r."offset" < to_offset
GROUP BY g.day, g.topic, g.partition, from_offset, to_offset
