-- The hundred keyed records 0 to 99 for topic test1.
SELECT 'test1' AS topic, i::VARCHAR::BLOB AS key, i::VARCHAR::BLOB AS value FROM range(100) t(i);
