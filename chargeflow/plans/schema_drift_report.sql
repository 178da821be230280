WITH {decoded},
k AS (SELECT topic, "partition", "offset", unnest(list_distinct(CASE WHEN parse_ok THEN json_keys(text) END)) AS field_name
      FROM (SELECT topic, "partition", "offset", text, parse_ok FROM r_ev WHERE parse_ok
            UNION ALL SELECT topic, "partition", "offset", text, parse_ok FROM p_ev WHERE parse_ok))
SELECT topic, field_name, count(*)::BIGINT AS message_count,
       (topic = 'recharge-log' AND field_name IN ('serviceName', 'bussinessRst', 'chargefee', 'requestId',
                                                  'receiveNotifyTime', 'provinceCode', 'orderId'))
       OR (topic = 'pay_json' AND field_name IN ('openid', 'phoneNum', 'money', 'date', 'lat', 'log')) AS expected
FROM k GROUP BY topic, field_name
