WITH last_words AS (
    SELECT start_date, route_id, arrival_delay_seconds AS delay
    FROM trip_updates
    WHERE delay IS NOT NULL
        AND regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AND regexp_matches(start_date, '[^\t-\r\x85\pZ]')
        AND regexp_matches(route_id, '[^\t-\r\x85\pZ]') AND regexp_matches(stop_id, '[^\t-\r\x85\pZ]')
    WINDOW visit AS (PARTITION BY trip_id, start_date, stop_sequence, stop_id)
    QUALIFY row_number() OVER (visit ORDER BY batch_time DESC, trip_update_id DESC) = 1
),
routes AS (
    SELECT start_date, route_id, count(*) AS visits, count(*) FILTER (delay > 300) AS late_visits,
        late_visits / visits AS late_share, avg(delay) AS avg_arrival_delay_seconds
    FROM last_words
    GROUP BY start_date, route_id
)
SELECT start_date, route_id,
    row_number() OVER (PARTITION BY start_date ORDER BY late_share DESC, visits DESC, route_id)::INT AS route_rank,
    * EXCLUDE (start_date, route_id)
FROM routes
WHERE visits >= 10
QUALIFY route_rank <= 10
