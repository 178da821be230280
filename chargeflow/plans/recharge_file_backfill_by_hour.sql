WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(t, chr(13)) THEN substr(t, 1, length(t) - 1) ELSE t END AS text
  FROM (SELECT file_name, line_no,
               CASE WHEN prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
        FROM recharge_files)),
o AS (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) END = 'OBJECT', false) AS ok FROM f),
e AS (SELECT CASE WHEN ok THEN json_extract_string(text, '$.serviceName') END AS svc,
             CASE WHEN ok THEN json_extract_string(text, '$.requestId') END AS rid,
             TRY_CAST(trim(CASE WHEN ok THEN json_extract_string(text, '$.chargefee') END) AS DECIMAL(18,2)) AS amount
      FROM o)
SELECT substr(rid, 1, 10) AS hour, sum(amount)::DOUBLE AS total_amount
FROM e WHERE svc = 'reChargeNotifyReq' AND amount IS NOT NULL AND coalesce(length(rid), 0) >= 17
GROUP BY 1
