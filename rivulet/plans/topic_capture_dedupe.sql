-- One row per record position with its number of captured copies.
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(key) AS key,
       any_value(value) AS value, count(*)::BIGINT AS copies
FROM topic_records GROUP BY topic, "partition", "offset";
