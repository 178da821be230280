WITH {decoded},
h AS (SELECT date_trunc('hour', ts) AS arrival_hour, count(*) AS c, sum(amount) AS a,
             count(*) FILTER (WHERE success) AS s FROM notif GROUP BY 1),
grid AS (SELECT unnest(generate_series((SELECT min(arrival_hour) FROM h), (SELECT max(arrival_hour) FROM h),
                                       INTERVAL 1 HOUR)) AS arrival_hour)
SELECT g.arrival_hour,
       (sum(coalesce(c, 0)) OVER w)::BIGINT AS order_count,
       (sum(coalesce(a, 0)) OVER w)::DOUBLE AS total_amount,
       (sum(coalesce(s, 0)) OVER w)::BIGINT AS success_count
FROM grid g LEFT JOIN h USING (arrival_hour)
WINDOW w AS (ORDER BY g.arrival_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
