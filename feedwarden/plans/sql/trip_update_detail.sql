SELECT * EXCLUDE (arrival_time_utc, departure_time_utc, batch_time, created_at),
    arrival_time_utc, departure_time_utc, batch_time, created_at,
    (coalesce(trim(trip_id, ' '), '') = '')::INT AS missing_trip_id_flag,
    (coalesce(trim(route_id, ' '), '') = '')::INT AS missing_route_id_flag,
    (coalesce(trim(stop_id, ' '), '') = '')::INT AS missing_stop_id_flag
FROM trip_updates
