WITH {decoded}
SELECT topic, "partition", "offset", amount, result_code, success, start_ts, end_ts, duration_ms, hour,
       province_code, province FROM notif_p
