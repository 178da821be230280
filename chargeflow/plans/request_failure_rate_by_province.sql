WITH {decoded}
SELECT province, count(*)::BIGINT AS order_count, count(*) FILTER (WHERE NOT success)::BIGINT AS failure_count,
       (count(*) FILTER (WHERE NOT success))::DOUBLE / count(*) AS failure_rate
FROM req_p GROUP BY province
