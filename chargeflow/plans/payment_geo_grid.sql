WITH {decoded}
SELECT day, floor(lat * 10)::BIGINT AS lat_cell, floor(log * 10)::BIGINT AS log_cell,
       count(*)::BIGINT AS payment_count, sum(amount)::DOUBLE AS total_amount,
       count(DISTINCT phone)::BIGINT AS distinct_phones
FROM pay WHERE lat BETWEEN -90 AND 90 AND log BETWEEN -180 AND 180 GROUP BY 1, 2, 3
