WITH {decoded},
t AS (SELECT topic, "partition", "offset", phone, radians(lat) AS lat, radians(log) AS lon,
             CAST(try_strptime(regexp_replace(date_text, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS TIMESTAMPTZ) AS tz
      FROM pay WHERE phone IS NOT NULL AND lat BETWEEN -90 AND 90 AND log BETWEEN -180 AND 180
        AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(Z|[+-]\d{2}:\d{2})')),
p AS (SELECT *, timezone('UTC', tz) AS ts, lag(timezone('UTC', tz)) OVER w AS before, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
      FROM t WHERE tz IS NOT NULL WINDOW w AS (PARTITION BY phone ORDER BY tz, "partition", "offset")),
d AS (SELECT *, 2 * 6371 * asin(least(1, sqrt(pow(sin((lat - lat0) / 2), 2)
                                            + cos(lat) * cos(lat0) * pow(sin((lon - lon0) / 2), 2)))) AS distance_km
      FROM p WHERE before IS NOT NULL)
SELECT topic, "partition", "offset", phone, before AS previous_time, ts AS payment_time, distance_km
FROM d WHERE distance_km >= 10 AND distance_km > 900 * date_diff('microsecond', before, ts) / 3600000000.0
