WITH rows AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value FROM recharge_msgs
  UNION ALL SELECT topic, "partition", "offset", timezone('UTC', "timestamp"), value FROM payment_msgs),
m AS (SELECT DISTINCT * FROM rows),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY ts, "partition", "offset") AS rn
      FROM m WHERE octet_length(value) >= 1),
landed AS (SELECT topic, CAST(ts AS DATE) AS day, count(*) AS row_count FROM rows GROUP BY 1, 2),
msgs AS (SELECT topic, CAST(ts AS DATE) AS day, count(*) AS message_count FROM m GROUP BY 1, 2),
resent AS (SELECT topic, CAST(ts AS DATE) AS day, count(*) AS resent_count FROM r WHERE rn > 1 GROUP BY 1, 2)
SELECT l.topic, l.day, l.row_count::BIGINT AS row_count, coalesce(m.message_count, 0)::BIGINT AS message_count,
       coalesce(r.resent_count, 0)::BIGINT AS resent_count
FROM landed l LEFT JOIN msgs m USING (topic, day) LEFT JOIN resent r USING (topic, day)
