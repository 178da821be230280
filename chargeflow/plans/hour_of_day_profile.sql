WITH {decoded}
SELECT province, substr(request_id, 9, 2) AS hour_of_day, count(*)::BIGINT AS order_count,
       sum(amount)::DOUBLE AS total_amount, (count(*) FILTER (WHERE success))::DOUBLE / count(*) AS success_rate
FROM notif_p GROUP BY 1, 2
