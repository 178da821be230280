WITH {decoded},
d AS (SELECT province, duration_ms, row_number() OVER (PARTITION BY province ORDER BY duration_ms) AS pos,
             count(*) OVER (PARTITION BY province) AS n
      FROM notif_p WHERE duration_ms IS NOT NULL)
SELECT province, any_value(n)::BIGINT AS timed_count,
       max(duration_ms) FILTER (WHERE pos = ceil(n * 0.5))::BIGINT AS median_ms,
       max(duration_ms) FILTER (WHERE pos = ceil(n * 95 / 100))::BIGINT AS p95_ms
FROM d GROUP BY province
