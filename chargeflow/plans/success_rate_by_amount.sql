WITH {decoded}
SELECT amount, count(*)::BIGINT AS order_count, count(*) FILTER (WHERE success)::BIGINT AS success_count,
       (count(*) FILTER (WHERE success))::DOUBLE / count(*) AS success_rate
FROM notif GROUP BY amount
