SELECT 'group01' AS group_id, topic || '-' || "partition" AS field, topic, "partition",
       (max("offset") + 1)::BIGINT AS next_offset
FROM recharge_msgs GROUP BY topic, "partition"
