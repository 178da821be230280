WITH {decoded},
n AS (SELECT province, substr(request_id, 1, 8) AS day, count(*) AS notification_count,
             count(*) FILTER (WHERE success) AS success_count, sum(amount) AS total_amount,
             avg(duration_ms) / 1000.0 AS mean_duration_s
      FROM notif_p GROUP BY ALL),
r AS (SELECT province, substr(request_id, 1, 8) AS day, count(*) AS request_count,
             count(*) FILTER (WHERE NOT success) AS request_failure_count FROM req_p GROUP BY ALL)
SELECT coalesce(n.province, r.province) AS province, coalesce(n.day, r.day) AS day,
       coalesce(n.notification_count, 0)::BIGINT AS notification_count,
       coalesce(n.success_count, 0)::BIGINT AS success_count,
       n.success_count::DOUBLE / n.notification_count AS success_rate,
       n.total_amount::DOUBLE AS total_amount, n.mean_duration_s,
       coalesce(r.request_count, 0)::BIGINT AS request_count,
       coalesce(r.request_failure_count, 0)::BIGINT AS request_failure_count
FROM n FULL OUTER JOIN r ON n.province = r.province AND n.day = r.day
