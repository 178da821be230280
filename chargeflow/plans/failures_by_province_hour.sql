WITH {decoded}
SELECT province, hour, count(*) FILTER (WHERE NOT success)::BIGINT AS failure_count
FROM notif_p GROUP BY province, hour
