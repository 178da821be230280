WITH {decoded}
SELECT topic, CAST(ts AS DATE) AS day, count(*)::BIGINT AS message_count,
       sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       count(*) FILTER (WHERE ok)::BIGINT AS valid_count
FROM (SELECT topic, ts, value, kind IN ('notification', 'request') AND reason IS NULL AS ok FROM r_ev
      UNION ALL SELECT topic, ts, value, reason IS NULL FROM p_ev)
GROUP BY 1, 2
