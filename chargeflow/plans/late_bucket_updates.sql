WITH {decoded}
SELECT hour, count(*)::BIGINT AS late_count, sum(amount)::DOUBLE AS late_amount
FROM notif
WHERE regexp_full_match(hour, '[0-9]{10}')
  AND ts >= try_strptime(hour, '%Y%m%d%H') + INTERVAL 2 HOUR
GROUP BY hour
