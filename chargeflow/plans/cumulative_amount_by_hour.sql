WITH {decoded},
h AS (SELECT hour, sum(amount) AS amt FROM notif GROUP BY hour)
SELECT hour, amt::DOUBLE AS total_amount,
       (sum(amt) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS running_amount
FROM h
