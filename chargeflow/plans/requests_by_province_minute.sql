WITH {decoded}
SELECT province, minute, sum(amount)::DOUBLE AS total_amount,
       count(*) FILTER (WHERE success)::BIGINT AS success_count
FROM req_p GROUP BY province, minute
