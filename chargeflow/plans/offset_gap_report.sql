WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM recharge_msgs
           UNION SELECT DISTINCT topic, "partition", "offset" FROM payment_msgs)
SELECT topic, "partition", count(*)::BIGINT AS message_count, min("offset") AS first_offset,
       max("offset") AS last_offset, (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets
FROM m GROUP BY topic, "partition"
