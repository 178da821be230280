WITH {decoded}
SELECT month, count(*)::BIGINT AS payment_count, sum(amount)::DOUBLE AS total_amount,
       count(DISTINCT phone)::BIGINT AS payers,
       CASE WHEN count(DISTINCT phone) > 0
            THEN (sum(amount) FILTER (WHERE phone IS NOT NULL))::DOUBLE / count(DISTINCT phone) END AS amount_per_payer
FROM pay GROUP BY month
