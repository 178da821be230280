WITH {decoded},
s AS (SELECT field, regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
             TRY_CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS p, TRY_CAST(value AS BIGINT) AS next_offset
      FROM offset_ledger
      WHERE group_id = 'group01' AND regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_full_match(value, '[0-9]+')),
usable AS (SELECT * FROM s WHERE p IS NOT NULL AND next_offset IS NOT NULL),
positions AS (
  SELECT * FROM usable
  UNION ALL
  SELECT DISTINCT topic || '-' || "partition", topic, "partition", 0 FROM r_raw WHERE NOT EXISTS (SELECT 1 FROM usable)),
found AS (
  SELECT field, count(*) AS message_count, max("offset") + 1 AS next_offset,
         sum(amount) FILTER (kind = 'notification' AND reason IS NULL) AS total_amount
  FROM r_ev JOIN positions ON r_ev.topic = positions.topic AND r_ev."partition" = p AND "offset" >= next_offset
  GROUP BY field)
SELECT group_id, field, coalesce(CAST(f.next_offset AS VARCHAR), value) AS value,
       coalesce(message_count, 0) AS message_count, coalesce(CAST(total_amount AS DOUBLE), 0) AS total_amount
FROM (SELECT * FROM offset_ledger
      UNION ALL
      SELECT 'group01', field, NULL FROM found
      WHERE field NOT IN (SELECT field FROM offset_ledger WHERE group_id = 'group01')) l
LEFT JOIN (SELECT 'group01' AS group_id, * FROM found) f USING (group_id, field)
