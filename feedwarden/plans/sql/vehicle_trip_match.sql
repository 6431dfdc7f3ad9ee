WITH positions AS (SELECT *, regexp_matches(trip_id, '[^\t-\r\x85\pZ]') IS TRUE AS has_trip FROM vehicle_positions)
SELECT vehicle_position_id, seen.trip_id, seen.batch_time,
    CASE WHEN NOT has_trip THEN 'no_trip_id' WHEN trip_update_id IS NULL THEN 'unmatched' ELSE 'matched' END
        AS match_status,
    trip_update_id, told.stop_id AS next_stop_id, arrival_delay_seconds,
    date_sub('second', told.batch_time, seen.batch_time) AS age_seconds
FROM positions AS seen LEFT JOIN trip_updates AS told
    ON told.trip_id = if(has_trip, seen.trip_id, NULL) AND told.start_date IS NOT DISTINCT FROM seen.start_date
    AND told.batch_time BETWEEN seen.batch_time - INTERVAL 600 SECOND AND seen.batch_time
QUALIFY row_number() OVER (PARTITION BY vehicle_position_id ORDER BY told.batch_time DESC, trip_update_id) = 1
