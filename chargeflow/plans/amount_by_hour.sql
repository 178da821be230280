WITH {decoded}
SELECT hour, sum(amount)::DOUBLE AS total_amount FROM notif GROUP BY hour
