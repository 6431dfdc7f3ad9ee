SELECT batch_id, count(*) AS total_trip_update_rows,
    count(*) FILTER (coalesce(trim(trip_id, ' '), '') = '') AS missing_trip_id_rows,
    count(*) FILTER (coalesce(trim(route_id, ' '), '') = '') AS missing_route_id_rows,
    count(*) FILTER (coalesce(trim(stop_id, ' '), '') = '') AS missing_stop_id_rows,
    -- Rounded half up in whole numbers, because DuckDB divides decimals as doubles.
    (20000 * missing_trip_id_rows + count(*)) // (2 * count(*)) / 100 AS missing_trip_id_percent
FROM trip_updates
GROUP BY batch_id
