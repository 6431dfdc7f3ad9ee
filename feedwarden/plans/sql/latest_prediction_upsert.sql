SELECT trip_id, start_date, stop_sequence, stop_id, trip_update_id, route_id, vehicle_id,
    COLUMNS('^arrival_|^departure_'), batch_time,
    min(batch_time) OVER visit AS first_seen, count(*) OVER visit AS report_count
FROM trip_updates
WHERE regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AND regexp_matches(stop_id, '[^\t-\r\x85\pZ]')
WINDOW visit AS (PARTITION BY trip_id, start_date, stop_sequence, stop_id)
QUALIFY row_number() OVER (visit ORDER BY batch_time DESC, trip_update_id DESC) = 1
