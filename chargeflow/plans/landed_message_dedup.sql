SELECT DISTINCT topic, "partition", "offset", "key", value, timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM (SELECT * FROM recharge_msgs UNION ALL SELECT * FROM payment_msgs)
