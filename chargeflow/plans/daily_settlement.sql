WITH {decoded},
f AS (SELECT file_name, line_no, CASE WHEN suffix(t, chr(13)) THEN substr(t, 1, length(t) - 1) ELSE t END AS text
      FROM (SELECT file_name, line_no, CASE WHEN prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
            FROM recharge_files)),
o AS (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) END = 'OBJECT', false) AS ok FROM f),
e AS (SELECT file_name, line_no,
             CASE WHEN ok THEN json_extract_string(text, '$.serviceName') END AS svc,
             CASE WHEN ok THEN json_extract_string(text, '$.bussinessRst') END AS rst,
             CASE WHEN ok THEN json_extract_string(text, '$.requestId') END AS rid,
             CASE WHEN ok THEN json_extract_string(text, '$.receiveNotifyTime') END AS rnt,
             CASE WHEN ok THEN json_extract_string(text, '$.provinceCode') END AS pc,
             TRY_CAST(trim(CASE WHEN ok THEN json_extract_string(text, '$.chargefee') END) AS DECIMAL(18,2)) AS amount
      FROM o),
n AS (SELECT file_name, line_no, amount, rst AS result_code, coalesce(rst = '0000', false) AS success, rid AS request_id,
             CASE WHEN regexp_full_match(substr(rid, 1, 17), '[0-9]{17}')
                  THEN try_strptime(substr(rid, 1, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
             CASE WHEN regexp_full_match(rnt, '[0-9]{17}') THEN try_strptime(rnt, '%Y%m%d%H%M%S%g') END AS end_ts,
             substr(rid, 1, 10) AS hour, pc AS province_code
      FROM e WHERE svc = 'reChargeNotifyReq' AND amount IS NOT NULL AND coalesce(length(rid), 0) >= 17),
s AS (SELECT request_id, amount, province_code, 0 AS source, ts, "partition", "offset", '' AS file_name, 0 AS line_no
      FROM notif WHERE success
      UNION ALL
      SELECT request_id, amount, province_code, 1, NULL, 0, 0, file_name, line_no FROM n WHERE success),
picked AS (SELECT DISTINCT ON (request_id) * FROM s ORDER BY request_id, source, ts, "partition", "offset", file_name, line_no)
SELECT coalesce(p.name, 'UNKNOWN') AS province, substr(request_id, 1, 8) AS day, count(*) AS order_count,
       CAST(sum(amount) AS DOUBLE) AS total_amount
FROM picked o LEFT JOIN prov p ON o.province_code = p.code GROUP BY ALL
