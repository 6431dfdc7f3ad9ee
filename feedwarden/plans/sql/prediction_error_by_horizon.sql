WITH errors AS (
    SELECT first(route_id) OVER visit AS route_id, epoch(first(batch_time) OVER visit - batch_time) AS lead_seconds,
        arrival_delay_seconds::BIGINT - first(arrival_delay_seconds) OVER visit AS off_by
    FROM trip_updates
    WHERE arrival_delay_seconds IS NOT NULL AND regexp_matches(trip_id, '[^\t-\r\x85\pZ]')
        AND regexp_matches(route_id, '[^\t-\r\x85\pZ]') AND regexp_matches(stop_id, '[^\t-\r\x85\pZ]')
    WINDOW visit AS (
        PARTITION BY trip_id, start_date, stop_sequence, stop_id ORDER BY batch_time DESC, trip_update_id DESC
    )
)
SELECT route_id, least(5 * round(lead_seconds / 300), 60)::INT AS lead_minutes, count(*) AS predictions,
    avg(off_by) AS mean_error_seconds, avg(abs(off_by)) AS mean_abs_error_seconds,
    count(*) FILTER (abs(off_by) <= 60) AS within_one_minute
FROM errors
WHERE lead_seconds > 0
GROUP BY ALL
