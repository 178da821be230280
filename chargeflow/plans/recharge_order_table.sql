WITH {decoded},
q AS (SELECT DISTINCT ON (request_id) * FROM req_p ORDER BY request_id, ts, "partition", "offset"),
n AS (SELECT DISTINCT ON (request_id) * FROM notif_p ORDER BY request_id, ts DESC, "partition" DESC, "offset" DESC),
qc AS (SELECT request_id, count(*) AS c FROM req GROUP BY ALL),
nc AS (SELECT request_id, count(*) AS c FROM notif GROUP BY ALL)
SELECT request_id, CASE WHEN n.ts IS NULL THEN 'pending' WHEN n.success THEN 'succeeded' ELSE 'failed' END AS status,
       q.ts AS requested_at, q.amount AS requested_amount, n.ts AS notified_at, n.amount AS notified_amount,
       n.result_code, n.duration_ms, coalesce(n.province, q.province) AS province,
       coalesce(qc.c, 0) AS request_count, coalesce(nc.c, 0) AS notification_count
FROM q FULL JOIN n USING (request_id) LEFT JOIN qc USING (request_id) LEFT JOIN nc USING (request_id)
