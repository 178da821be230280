WITH {decoded}
SELECT topic, "partition", "offset", request_id, start_ts, end_ts, duration_ms FROM notif
