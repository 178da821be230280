WITH {decoded}
SELECT phone, count(DISTINCT openid)::BIGINT AS openid_count, count(*)::BIGINT AS payment_count
FROM pay WHERE phone IS NOT NULL AND openid IS NOT NULL GROUP BY phone HAVING count(DISTINCT openid) >= 2
