WITH {decoded}
SELECT topic, "partition", "offset", amount, result_code, success, minute, hour, province_code, province
FROM req_p
