WITH {decoded},
d AS (SELECT hour, date_diff('microsecond', start_ts, ts) / 1e6 AS delay_s FROM notif WHERE start_ts IS NOT NULL)
SELECT hour, count(*)::BIGINT AS notification_count, avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s,
       count(*) FILTER (WHERE delay_s > 3600)::BIGINT AS late_count
FROM d GROUP BY hour
