-- Seeded users (seed 42), one per profile line.
SELECT id, substr(md5('42:name:' || id), 1, 4) AS name,
       ((('0x' || substr(md5('42:age:' || id), 1, 8))::BIGINT % 100) + 1)::INT AS age,
       1704067200000 + id * 200 AS create_time
FROM range((SELECT count(*) FROM profile_lines)) t(id);
