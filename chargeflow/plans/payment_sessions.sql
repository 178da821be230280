WITH {decoded},
t AS (SELECT phone, amount, CAST(try_strptime(regexp_replace(date_text, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS TIMESTAMPTZ) AS tz
      FROM pay WHERE phone IS NOT NULL
        AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(Z|[+-]\d{2}:\d{2})')),
u AS (SELECT phone, amount, timezone('UTC', tz) AS ts FROM t WHERE tz IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, ts) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY phone ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT *, lag(ts) OVER (PARTITION BY phone ORDER BY ts) AS prev FROM u))
SELECT phone, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS payment_count,
       sum(amount)::DOUBLE AS total_amount
FROM s GROUP BY phone, sid
