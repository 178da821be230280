WITH {decoded},
g AS (SELECT month, phone, sum(amount) AS amt, count(*) AS n FROM pay WHERE phone IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY amt DESC, phone ASC) AS rk FROM g)
SELECT month, rk::INTEGER AS rank, phone, amt::DOUBLE AS total_amount, n::BIGINT AS payment_count
FROM r WHERE rk <= 10
