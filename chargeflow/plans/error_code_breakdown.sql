WITH {decoded}
SELECT province, result_code, count(*)::BIGINT AS failure_count, sum(amount)::DOUBLE AS total_amount
FROM notif_p WHERE NOT success GROUP BY province, result_code
