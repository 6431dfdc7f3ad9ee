SELECT trip_id, start_date, route_id, count(DISTINCT batch_id) AS batches,
    min(batch_time) AS first_seen, max(batch_time) AS last_seen,
    row_number() OVER (PARTITION BY trip_id, start_date ORDER BY batches DESC, last_seen DESC, route_id) = 1 AS is_main
FROM trip_updates
WHERE regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AND regexp_matches(route_id, '[^\t-\r\x85\pZ]')
GROUP BY trip_id, start_date, route_id
QUALIFY count(*) OVER (PARTITION BY trip_id, start_date) > 1
