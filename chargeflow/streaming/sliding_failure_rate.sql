WITH {decoded},
w AS (SELECT province, success, date_trunc('minute', start_ts) - to_minutes(k) AS window_start
      FROM notif_p, range(10) AS r(k) WHERE start_ts IS NOT NULL)
SELECT province, window_start, count(*)::BIGINT AS notification_count,
       count(*) FILTER (WHERE NOT success)::BIGINT AS failure_count,
       (count(*) FILTER (WHERE NOT success))::DOUBLE / count(*) AS failure_rate
FROM w GROUP BY province, window_start
