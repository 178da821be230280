WITH {decoded},
days AS (SELECT DISTINCT CAST(ts AS DATE) AS booked_on FROM r_raw),
known AS (
  SELECT d.booked_on, n.request_id, arg_max(n, (n.ts, n."partition", n."offset")) AS last
  FROM days d JOIN notif_p n ON CAST(n.ts AS DATE) <= d.booked_on GROUP BY ALL),
settled AS (
  SELECT booked_on, last.province AS province, substr(request_id, 1, 8) AS day, count(*) AS n, sum(last.amount) AS amount
  FROM known WHERE last.success GROUP BY ALL),
places AS (SELECT DISTINCT province, day FROM settled),
runs AS (
  SELECT booked_on, province, day, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
  FROM days CROSS JOIN places LEFT JOIN settled USING (booked_on, province, day)),
changes AS (
  SELECT booked_on, province, day, n - lag(n, 1, 0) OVER w AS order_change, amount - lag(amount, 1, 0) OVER w AS amount_change
  FROM runs WINDOW w AS (PARTITION BY province, day ORDER BY booked_on))
SELECT booked_on, province, day, order_change::BIGINT AS order_change, amount_change::DOUBLE AS amount_change
FROM changes WHERE order_change <> 0 OR amount_change <> 0
