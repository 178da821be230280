WITH {decoded},
g AS (SELECT phone, month, sum(amount) AS amt FROM pay
      WHERE phone IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY 1, 2)
SELECT a.phone, a.month, a.amt::DOUBLE AS total_amount, b.amt::DOUBLE AS prev_amount,
       (a.amt - b.amt)::DOUBLE AS change
FROM g a LEFT JOIN g b ON a.phone = b.phone
  AND strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = b.month
