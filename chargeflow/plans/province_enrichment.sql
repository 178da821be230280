WITH {decoded}
SELECT e.topic, e."partition", e."offset", e.serviceName, e.provinceCode AS province_code,
       coalesce(p.name, 'UNKNOWN') AS province
FROM r_ev e LEFT JOIN prov p ON e.provinceCode = p.code
WHERE e.parse_ok AND e.serviceName IS NOT NULL
