-- The newest record of every key, unless it deletes the key.
WITH newest AS (
  SELECT * FROM topic_records WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1)
SELECT topic, key, value, partition, "offset", timestamp FROM newest WHERE value IS NOT NULL;
