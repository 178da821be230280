WITH {decoded}
SELECT e.provinceCode AS province_code, count(*)::BIGINT AS message_count, min(e.ts) AS first_seen,
       max(e.ts) AS last_seen
FROM r_ev e LEFT JOIN prov p ON e.provinceCode = p.code
WHERE e.parse_ok AND e.serviceName IN ('reChargeNotifyReq', 'sendRechargeReq') AND p.code IS NULL
GROUP BY 1
