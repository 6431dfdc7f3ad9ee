WITH last_words AS (
    SELECT route_id, stop_id, start_date, arrival_time_utc AS arrival
    FROM trip_updates
    WHERE abs(arrival - epoch(batch_time)) <= 86400
        AND regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AND regexp_matches(start_date, '[^\t-\r\x85\pZ]')
        AND regexp_matches(route_id, '[^\t-\r\x85\pZ]') AND regexp_matches(stop_id, '[^\t-\r\x85\pZ]')
    WINDOW visit AS (PARTITION BY trip_id, start_date, stop_sequence, stop_id)
    QUALIFY row_number() OVER (visit ORDER BY batch_time DESC, trip_update_id DESC) = 1
),
gaps AS (
    SELECT *, arrival - lag(arrival) OVER (PARTITION BY route_id, stop_id, start_date ORDER BY arrival) AS gap
    FROM last_words
)
SELECT route_id, stop_id, count(*) AS headways, avg(gap) AS avg_headway_seconds, max(gap) AS max_headway_seconds,
    count(*) FILTER (gap < 120) AS bunched_headways
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
