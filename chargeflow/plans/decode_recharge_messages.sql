WITH {decoded}
SELECT topic, "partition", "offset", ts AS "timestamp", parse_ok, serviceName, bussinessRst, chargefee,
       requestId, receiveNotifyTime, provinceCode, orderId FROM r_dec
