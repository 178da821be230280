WITH {decoded}
SELECT count(*)::BIGINT AS order_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
       count(*) FILTER (WHERE success)::BIGINT AS success_count,
       coalesce(sum(duration_ms), 0) / 1000.0 AS total_duration_s
FROM notif
