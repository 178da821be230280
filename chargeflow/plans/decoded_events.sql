-- Decoded, validated recharge and payment events over the landed tables, as DuckDB CTEs.
-- Every statement of expected results starts from these definitions; each message (topic, partition, offset) once.
r_raw AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value FROM recharge_msgs),
r_txt AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN try(decode(value)) IS NOT NULL THEN decode(value)
                 ELSE array_to_string(list_transform(range(octet_length(value)),
                        lambda i: CASE WHEN ('0x' || substr(hex(value), 2 * i + 1, 2))::INTEGER < 128
                                  THEN chr(('0x' || substr(hex(value), 2 * i + 1, 2))::INTEGER)
                                  ELSE chr(65533) END), '') END AS text
  FROM r_raw),
r_dec AS (
  SELECT topic, "partition", "offset", ts, value, text, ok AS parse_ok,
         CASE WHEN ok THEN json_extract_string(text, '$.serviceName') END AS serviceName,
         CASE WHEN ok THEN json_extract_string(text, '$.bussinessRst') END AS bussinessRst,
         CASE WHEN ok THEN json_extract_string(text, '$.chargefee') END AS chargefee,
         CASE WHEN ok THEN json_extract_string(text, '$.requestId') END AS requestId,
         CASE WHEN ok THEN json_extract_string(text, '$.receiveNotifyTime') END AS receiveNotifyTime,
         CASE WHEN ok THEN json_extract_string(text, '$.provinceCode') END AS provinceCode,
         CASE WHEN ok THEN json_extract_string(text, '$.orderId') END AS orderId
  FROM (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) END = 'OBJECT', false) AS ok FROM r_txt)),
r_ev AS (
  SELECT *, CASE WHEN NOT parse_ok THEN 'bad_json'
                 WHEN serviceName IS NULL THEN 'no_service'
                 WHEN kind IN ('notification', 'request') AND amount IS NULL THEN 'bad_amount'
                 WHEN kind = 'notification' AND coalesce(length(requestId), 0) < 17 THEN 'short_request_id'
                 WHEN kind = 'request' AND coalesce(length(requestId), 0) < 12 THEN 'short_request_id'
            END AS reason
  FROM (SELECT *, CASE WHEN serviceName = 'reChargeNotifyReq' THEN 'notification'
                       WHEN serviceName = 'sendRechargeReq' THEN 'request' ELSE 'other' END AS kind,
               TRY_CAST(trim(chargefee) AS DECIMAL(18,2)) AS amount
        FROM r_dec)),
prov AS (
  SELECT tok[1] AS code, arg_max(tok[2], line_no) AS name
  FROM (SELECT line_no, string_split(line, ' ') AS tok FROM province_lines)
  WHERE len(tok) >= 2 GROUP BY tok[1]),
notif AS (
  SELECT *, date_diff('millisecond', start_ts, end_ts) AS duration_ms
  FROM (SELECT topic, "partition", "offset", ts, amount, bussinessRst AS result_code,
               coalesce(bussinessRst = '0000', false) AS success,
               CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{17}')
                    THEN try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
               CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{17}')
                    THEN try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g') END AS end_ts,
               requestId AS request_id, substr(requestId, 1, 10) AS hour, provinceCode AS province_code
        FROM r_ev WHERE kind = 'notification' AND reason IS NULL)),
notif_p AS (
  SELECT n.*, coalesce(p.name, 'UNKNOWN') AS province FROM notif n LEFT JOIN prov p ON n.province_code = p.code),
req AS (
  SELECT topic, "partition", "offset", ts, amount, bussinessRst AS result_code,
         coalesce(bussinessRst = '0000', false) AS success, requestId AS request_id,
         substr(requestId, 1, 12) AS minute, substr(requestId, 1, 10) AS hour, provinceCode AS province_code
  FROM r_ev WHERE kind = 'request' AND reason IS NULL),
req_p AS (
  SELECT r.*, coalesce(p.name, 'UNKNOWN') AS province FROM req r LEFT JOIN prov p ON r.province_code = p.code),
p_raw AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value FROM payment_msgs),
p_txt AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN try(decode(value)) IS NOT NULL THEN decode(value)
                 ELSE array_to_string(list_transform(range(octet_length(value)),
                        lambda i: CASE WHEN ('0x' || substr(hex(value), 2 * i + 1, 2))::INTEGER < 128
                                  THEN chr(('0x' || substr(hex(value), 2 * i + 1, 2))::INTEGER)
                                  ELSE chr(65533) END), '') END AS text
  FROM p_raw),
p_ev AS (
  SELECT *, CASE WHEN NOT parse_ok THEN 'bad_json' WHEN amount IS NULL THEN 'bad_amount'
                 WHEN coalesce(length(date), 0) < 10 THEN 'bad_date' END AS reason
  FROM (SELECT topic, "partition", "offset", ts, value, text, ok AS parse_ok,
               CASE WHEN ok THEN json_extract_string(text, '$.openid') END AS openid,
               CASE WHEN ok THEN json_extract_string(text, '$.phoneNum') END AS phoneNum,
               CASE WHEN ok THEN json_extract_string(text, '$.date') END AS date,
               TRY_CAST(trim(CASE WHEN ok THEN json_extract_string(text, '$.money') END) AS DECIMAL(18,2)) AS amount,
               CASE WHEN ok THEN CASE WHEN json_type(json_extract(text, '$.lat')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN CAST(json_extract(text, '$.lat') AS DOUBLE) END END AS lat,
               CASE WHEN ok THEN CASE WHEN json_type(json_extract(text, '$.log')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN CAST(json_extract(text, '$.log') AS DOUBLE) END END AS log
        FROM (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) END = 'OBJECT', false) AS ok FROM p_txt))),
pay AS (
  SELECT topic, "partition", "offset", ts, openid, phoneNum AS phone, amount, substr(date, 1, 10) AS day,
         substr(date, 1, 7) AS month, date AS date_text, lat, log
  FROM p_ev WHERE reason IS NULL)
