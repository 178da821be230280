WITH {decoded}
SELECT province, hour, count(*)::BIGINT AS timed_count, min(duration_ms) / 1000.0 AS min_s,
       max(duration_ms) / 1000.0 AS max_s, avg(duration_ms) / 1000.0 AS mean_s
FROM notif_p WHERE duration_ms IS NOT NULL GROUP BY province, hour
