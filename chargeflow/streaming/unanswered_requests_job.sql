WITH {decoded},
n AS (SELECT request_id, min(ts) AS first_answer FROM notif GROUP BY request_id),
q AS (SELECT DISTINCT ON (request_id) request_id, ts AS requested_at, amount, province
      FROM req_p ORDER BY request_id, ts, "partition", "offset")
SELECT q.request_id, q.requested_at, q.amount, q.province
FROM q LEFT JOIN n USING (request_id)
WHERE (n.first_answer IS NULL OR n.first_answer > q.requested_at + INTERVAL 15 MINUTE)
  AND q.requested_at + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM r_raw)
