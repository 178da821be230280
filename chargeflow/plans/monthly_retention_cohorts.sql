WITH {decoded},
m AS (SELECT DISTINCT phone, month FROM pay WHERE phone IS NOT NULL),
c AS (SELECT phone, min(month) AS cohort_month FROM m GROUP BY phone),
a AS (SELECT c.cohort_month, m.month, count(*) AS active_phones FROM m JOIN c USING (phone) GROUP BY 1, 2)
SELECT a.cohort_month, a.month, s.active_phones::BIGINT AS cohort_size, a.active_phones::BIGINT AS active_phones
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.month = s.cohort_month
