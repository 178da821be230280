SELECT group_id, regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
       TRY_CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
       TRY_CAST(value AS BIGINT) AS next_offset
FROM offset_ledger
WHERE regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_full_match(value, '[0-9]+')
