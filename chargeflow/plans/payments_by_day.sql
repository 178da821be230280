WITH {decoded}
SELECT day, sum(amount)::DOUBLE AS total_amount FROM pay GROUP BY day
