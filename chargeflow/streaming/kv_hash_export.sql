WITH {decoded},
ov AS (SELECT count(*) AS c, coalesce(sum(amount), 0) AS a, count(*) FILTER (WHERE success) AS s,
              coalesce(sum(duration_ms), 0) / 1000.0 AS t FROM notif),
rt AS (SELECT count(*) AS c, coalesce(sum(amount), 0) AS a,
              count(*) FILTER (WHERE coalesce(bussinessRst = '0000', false)) AS s
       FROM r_ev WHERE parse_ok AND kind = 'notification' AND amount IS NOT NULL)
SELECT 'res1' AS hash, 'orider_sum' AS field, c::VARCHAR AS value FROM ov
UNION ALL SELECT 'res1', 'money_sum', CAST(a AS DECIMAL(38,2))::VARCHAR FROM ov
UNION ALL SELECT 'res1', 'success_sum', s::VARCHAR FROM ov
UNION ALL SELECT 'res1', 'time', CAST(t AS DECIMAL(38,3))::VARCHAR FROM ov
UNION ALL SELECT 'RechargeRedis', 'orderId', c::VARCHAR FROM rt
UNION ALL SELECT 'RechargeRedis', 'chargefee', CAST(a AS DECIMAL(38,2))::VARCHAR FROM rt
UNION ALL SELECT 'RechargeRedis', 'success_sum', s::VARCHAR FROM rt
UNION ALL SELECT 'money_sum', day, CAST(sum(amount) AS DECIMAL(38,2))::VARCHAR FROM pay GROUP BY day
UNION ALL SELECT 'avg_month', '(' || month || ',' || coalesce(phone, 'null') || ')',
                 CAST(sum(amount) AS DECIMAL(38,2))::VARCHAR FROM pay GROUP BY month, phone
