WITH periods AS (
    SELECT DISTINCT route_id,
        coalesce(active_start_utc, epoch(min(batch_time) OVER (PARTITION BY entity_id))) AS opens,
        coalesce(active_end_utc, epoch(max(batch_time) OVER (PARTITION BY entity_id))) AS closes
    FROM service_alerts
    QUALIFY regexp_matches(route_id, '[^\t-\r\x85\pZ]')
),
marked AS (
    SELECT *, EXISTS (
        FROM periods WHERE route_id = trip.route_id AND opens <= epoch(batch_time) AND epoch(batch_time) < closes
    ) AS under_alert
    FROM trip_updates AS trip
    WHERE route_id IN (SELECT route_id FROM periods)
)
SELECT route_id, under_alert, count(*) AS stop_update_count, avg(arrival_delay_seconds) AS avg_arrival_delay_seconds,
    count(*) FILTER (arrival_delay_seconds > 300) AS arrivals_over_5_mins_late
FROM marked
GROUP BY ALL
