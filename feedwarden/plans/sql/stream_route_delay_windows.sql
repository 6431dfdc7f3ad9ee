SELECT route_id, time_bucket(INTERVAL 15 MINUTE, batch_time) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS stop_update_count,
    avg(arrival_delay_seconds) AS avg_arrival_delay_seconds, max(arrival_delay_seconds) AS max_arrival_delay_seconds,
    count(*) FILTER (arrival_delay_seconds > 300) AS arrivals_over_5_mins_late
FROM trip_updates
WHERE trim(route_id, ' ') <> ''
GROUP BY route_id, window_start
