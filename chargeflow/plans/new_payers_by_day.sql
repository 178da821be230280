WITH {decoded},
d AS (SELECT DISTINCT phone, day FROM pay WHERE phone IS NOT NULL),
f AS (SELECT phone, min(day) AS first_day FROM d GROUP BY phone)
SELECT d.day, count(*)::BIGINT AS payers, count(*) FILTER (WHERE d.day = f.first_day)::BIGINT AS new_payers
FROM d JOIN f USING (phone) GROUP BY d.day
