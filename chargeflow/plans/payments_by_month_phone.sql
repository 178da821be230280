WITH {decoded}
SELECT month, phone, sum(amount)::DOUBLE AS total_amount FROM pay GROUP BY month, phone
