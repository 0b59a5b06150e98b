-- Both feeds as labelled lines.
SELECT 'stream1' AS source, seq, 'stream1: ' || coalesce(value::VARCHAR, 'null') AS line FROM int_feed
UNION ALL
SELECT 'stream2', seq, 'stream2: ' || coalesce(value::VARCHAR, 'null') FROM long_feed;
