WITH {decoded},
arrived AS (SELECT * FROM r_ev WHERE ts <= TIMESTAMP '2026-04-01 00:00:00'),
n AS (SELECT * FROM notif WHERE ts <= TIMESTAMP '2026-04-01 00:00:00')
SELECT CASE WHEN (SELECT count(*) FROM arrived) > 0 THEN count(*) END::BIGINT AS order_count,
       CASE WHEN (SELECT count(*) FROM arrived) > 0 THEN coalesce(sum(amount), 0) END::DOUBLE AS total_amount,
       CASE WHEN (SELECT count(*) FROM arrived) > 0 THEN count(*) FILTER (WHERE success) END::BIGINT AS success_count,
       CASE WHEN (SELECT count(*) FROM arrived) > 0 THEN coalesce(sum(duration_ms), 0) / 1000.0 END AS total_duration_s
FROM n
