WITH totals AS (
    SELECT route_id, count(*) AS stop_update_count,
        sum(arrival_delay_seconds) AS a, count(arrival_delay_seconds) AS arrivals,
        sum(departure_delay_seconds) AS d, count(departure_delay_seconds) AS departures,
        max(COLUMNS('.*_delay_seconds')) AS "max_\0",
        count(*) FILTER (arrival_delay_seconds > 300) AS arrivals_over_5_mins_late,
        count(*) FILTER (departure_delay_seconds > 300) AS departures_over_5_mins_late
    FROM trip_updates
    WHERE trim(route_id, ' ') <> ''
    GROUP BY route_id
)
-- Rounded half away from zero in whole numbers, because DuckDB divides decimals as doubles.
SELECT route_id, stop_update_count,
    sign(a) * ((200 * abs(a) + arrivals) // (2 * arrivals)) / 100 AS avg_arrival_delay_seconds,
    sign(a) * ((200 * abs(a) + 60 * arrivals) // (120 * arrivals)) / 100 AS avg_arrival_delay_minutes,
    sign(d) * ((200 * abs(d) + departures) // (2 * departures)) / 100 AS avg_departure_delay_seconds,
    sign(d) * ((200 * abs(d) + 60 * departures) // (120 * departures)) / 100 AS avg_departure_delay_minutes,
    COLUMNS('^max_|_late$')
FROM totals
WHERE stop_update_count >= 10
