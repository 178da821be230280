WITH {decoded},
e AS (SELECT 'notification' AS event_type, substr(request_id, 1, 8) AS day, amount FROM notif
      UNION ALL SELECT 'request', substr(request_id, 1, 8), amount FROM req
      UNION ALL SELECT 'payment', day, amount FROM pay)
SELECT event_type, day, count(*) AS event_count, CAST(sum(amount) AS DOUBLE) AS total_amount FROM e GROUP BY ALL
