WITH {decoded},
s AS (SELECT field, regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
             TRY_CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS p, TRY_CAST(value AS BIGINT) AS saved
      FROM offset_ledger
      WHERE group_id = 'group01' AND regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_full_match(value, '[0-9]+')),
since AS (SELECT topic, "partition" AS p, min("offset") AS first FROM r_raw WHERE ts >= TIMESTAMP '2026-03-01' GROUP BY ALL),
entries AS (
  SELECT field, s.topic, s.p, saved, least(coalesce(first, saved), saved) AS from_offset
  FROM s LEFT JOIN since ON s.topic = since.topic AND s.p = since.p WHERE s.p IS NOT NULL AND saved IS NOT NULL),
found AS (
  SELECT field, count(*) AS message_count, max("offset") + 1 AS next_offset,
         sum(amount) FILTER (kind = 'notification' AND reason IS NULL) AS total_amount
  FROM r_ev JOIN entries ON r_ev.topic = entries.topic AND r_ev."partition" = p AND "offset" >= from_offset
  GROUP BY field)
SELECT 'group01' AS group_id, field, from_offset, coalesce(next_offset, saved) AS next_offset,
       coalesce(message_count, 0) AS message_count, coalesce(CAST(total_amount AS DOUBLE), 0) AS total_amount
FROM entries LEFT JOIN found USING (field)
