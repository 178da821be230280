WITH {decoded}
SELECT phone, day, sum(amount)::DOUBLE AS total_amount, count(*)::BIGINT AS payment_count
FROM pay WHERE phone IS NOT NULL GROUP BY phone, day HAVING sum(amount) > 1000
