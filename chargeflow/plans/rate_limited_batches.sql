WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM recharge_msgs),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS rk FROM m)
SELECT (rk // 300)::BIGINT AS batch_no, topic, "partition", min("offset") AS first_offset,
       max("offset") AS last_offset, count(*)::BIGINT AS message_count
FROM r GROUP BY 1, 2, 3
