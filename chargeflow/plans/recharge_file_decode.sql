WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(t, chr(13)) THEN substr(t, 1, length(t) - 1) ELSE t END AS text
  FROM (SELECT file_name, line_no,
               CASE WHEN prefix(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
        FROM recharge_files)),
o AS (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) END = 'OBJECT', false) AS ok FROM f)
SELECT file_name, line_no, text, ok AS parse_ok,
       CASE WHEN ok THEN json_extract_string(text, '$.serviceName') END AS serviceName,
       CASE WHEN ok THEN json_extract_string(text, '$.bussinessRst') END AS bussinessRst,
       CASE WHEN ok THEN json_extract_string(text, '$.chargefee') END AS chargefee,
       CASE WHEN ok THEN json_extract_string(text, '$.requestId') END AS requestId,
       CASE WHEN ok THEN json_extract_string(text, '$.receiveNotifyTime') END AS receiveNotifyTime,
       CASE WHEN ok THEN json_extract_string(text, '$.provinceCode') END AS provinceCode
FROM o
