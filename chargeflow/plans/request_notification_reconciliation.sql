WITH {decoded},
ids AS (SELECT request_id, bool_or(is_req) AS is_req, bool_or(is_not) AS is_not FROM (
          SELECT request_id, true AS is_req, false AS is_not FROM req
          UNION ALL SELECT request_id, false, true FROM notif) GROUP BY request_id)
SELECT substr(request_id, 1, 8) AS day,
       count(*) FILTER (WHERE is_req)::BIGINT AS request_ids,
       count(*) FILTER (WHERE is_not)::BIGINT AS notified_ids,
       count(*) FILTER (WHERE is_req AND is_not)::BIGINT AS matched_ids,
       count(*) FILTER (WHERE is_req AND NOT is_not)::BIGINT AS unmatched_requests,
       count(*) FILTER (WHERE is_not AND NOT is_req)::BIGINT AS unmatched_notifications
FROM ids GROUP BY 1
