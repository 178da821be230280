WITH {decoded}
SELECT topic, CAST(ts AS DATE) AS day, reason, count(*)::BIGINT AS reject_count
FROM (SELECT topic, ts, reason FROM r_ev WHERE reason IS NOT NULL
      UNION ALL SELECT topic, ts, reason FROM p_ev WHERE reason IS NOT NULL)
GROUP BY 1, 2, 3
