WITH {decoded},
n AS (SELECT province, substr(request_id, 1, 8) AS day, hour, amount FROM notif_p)
SELECT 'hour' AS level, province, day, hour, count(*)::BIGINT AS order_count, sum(amount)::DOUBLE AS total_amount
FROM n GROUP BY province, day, hour
UNION ALL SELECT 'day', province, day, NULL, count(*)::BIGINT, sum(amount)::DOUBLE FROM n GROUP BY province, day
UNION ALL SELECT 'province', province, NULL, NULL, count(*)::BIGINT, sum(amount)::DOUBLE FROM n GROUP BY province
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*)::BIGINT, coalesce(sum(amount), 0)::DOUBLE FROM n
