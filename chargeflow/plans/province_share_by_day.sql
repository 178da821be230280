WITH {decoded},
g AS (SELECT substr(request_id, 1, 8) AS day, province, sum(amount) AS amt FROM notif_p GROUP BY 1, 2)
SELECT day, province, amt::DOUBLE AS total_amount,
       CASE WHEN sum(amt) OVER (PARTITION BY day) <> 0
            THEN amt::DOUBLE / (sum(amt) OVER (PARTITION BY day))::DOUBLE END AS share
FROM g
