WITH {decoded}
SELECT phone, count(*)::BIGINT AS payment_count, sum(amount)::DOUBLE AS total_amount,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS active_days
FROM pay WHERE phone IS NOT NULL GROUP BY phone
