WITH saved AS (
  SELECT group_id, regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
         TRY_CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
         TRY_CAST(value AS BIGINT) AS saved_offset
  FROM offset_ledger WHERE regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_full_match(value, '[0-9]+')),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM recharge_msgs
      UNION SELECT DISTINCT topic, "partition", "offset" FROM payment_msgs),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY 1, 2),
cand AS (SELECT DISTINCT g.group_id, g.topic, p."partition" FROM (SELECT DISTINCT group_id, topic FROM saved) g
         JOIN parts p ON p.topic = g.topic
         UNION SELECT group_id, topic, "partition" FROM saved)
SELECT c.group_id, c.topic, c."partition", s.saved_offset, p.end_offset::BIGINT AS end_offset,
       (SELECT count(*) FROM m WHERE m.topic = c.topic AND m."partition" = c."partition"
          AND (s.saved_offset IS NULL OR m."offset" >= s.saved_offset))::BIGINT AS pending_messages
FROM cand c LEFT JOIN saved s USING (group_id, topic, "partition") LEFT JOIN parts p USING (topic, "partition")
