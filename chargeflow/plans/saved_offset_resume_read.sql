WITH s AS (
  SELECT regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
         TRY_CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS p,
         TRY_CAST(value AS BIGINT) AS next_offset
  FROM offset_ledger
  WHERE group_id = 'group01' AND regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_full_match(value, '[0-9]+'))
SELECT DISTINCT m.topic, m."partition", m."offset", timezone('UTC', m."timestamp") AS "timestamp", m.value
FROM recharge_msgs m JOIN s ON m.topic = s.topic AND m."partition" = s.p
WHERE m."offset" >= s.next_offset
