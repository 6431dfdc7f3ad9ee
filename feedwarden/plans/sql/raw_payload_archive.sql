WITH polls AS (
    SELECT 'rail' AS feed_kind, * REPLACE (encode(payload) AS payload) FROM rail_polls
    UNION ALL SELECT 'trip', * FROM trip_polls
    UNION ALL SELECT 'vehicle', * FROM vehicle_polls
    UNION ALL SELECT 'alert', * FROM alert_polls
)
SELECT DISTINCT feed_kind, poll_id, endpoint_name,
    date_trunc('second', polled_at) AS batch_time, polled_at::DATE AS batch_date,
    octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM polls
WHERE payload IS NOT NULL
