-- Records of topic test1 that break the keyed-number format, with the first reason.
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value
           FROM topic_records WHERE topic = 'test1'),
c AS (SELECT "partition", "offset",
             CASE WHEN key IS NULL THEN 'null_key'
                  WHEN value IS NULL THEN 'null_value'
                  WHEN key <> value THEN 'mismatch'
                  WHEN NOT regexp_full_match(key::VARCHAR, '0|[1-9][0-9]?') THEN 'bad_number' END AS reason
      FROM r)
SELECT * FROM c WHERE reason IS NOT NULL;
