WITH screened AS (
    SELECT *, nullif(concat_ws(',',
        if(regexp_matches(trip_id, '[^\t-\r\x85\pZ]'), NULL, 'missing_trip_id'),
        if(regexp_matches(route_id, '[^\t-\r\x85\pZ]'), NULL, 'missing_route_id'),
        if(regexp_matches(stop_id, '[^\t-\r\x85\pZ]'), NULL, 'missing_stop_id'),
        if(row_number() OVER copies = 1, NULL, 'duplicate_trip_stop_time')
    ), '') AS reasons
    FROM trip_updates
    WINDOW copies AS (
        PARTITION BY batch_id, trip_id, stop_id, arrival_time_utc, departure_time_utc ORDER BY trip_update_id
    )
)
SELECT trip_update_id, batch_id, if(reasons IS NULL, 'clean', 'quarantine') AS destination, reasons FROM screened
