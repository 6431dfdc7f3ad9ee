SELECT route_id, count(*) AS stop_update_count,
    avg(COLUMNS('.*_delay_seconds')) AS "avg_\0",
    max(COLUMNS('.*_delay_seconds')) AS "max_\0",
    count(*) FILTER (arrival_delay_seconds > 300) AS arrivals_over_5_mins_late,
    count(*) FILTER (departure_delay_seconds > 300) AS departures_over_5_mins_late
FROM trip_updates
WHERE trim(route_id, ' ') <> ''
GROUP BY route_id
