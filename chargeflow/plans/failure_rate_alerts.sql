WITH {decoded}
SELECT * FROM (
  SELECT province, hour, count(*)::BIGINT AS notification_count,
         count(*) FILTER (WHERE NOT success)::BIGINT AS failure_count,
         (count(*) FILTER (WHERE NOT success))::DOUBLE / count(*) AS failure_rate
  FROM notif_p GROUP BY province, hour)
WHERE failure_count >= 2 AND failure_rate >= 0.5
