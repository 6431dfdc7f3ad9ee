SELECT route_id, batch_time::DATE AS batch_date, hour(batch_time)::INT AS batch_hour, count(*) AS stop_update_count,
    avg(arrival_delay_seconds) AS avg_arrival_delay_seconds, max(arrival_delay_seconds) AS max_arrival_delay_seconds,
    count(*) FILTER (arrival_delay_seconds > 300) AS arrivals_over_5_mins_late
FROM trip_updates
WHERE trim(route_id, ' ') <> ''
GROUP BY CUBE (route_id, batch_date, batch_hour)
HAVING count(*) > 0
