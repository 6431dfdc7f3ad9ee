WITH last_words AS (
    SELECT trip_id, start_date, stop_sequence, stop_id, arrival_delay_seconds::BIGINT AS delay
    FROM trip_updates
    WHERE delay IS NOT NULL AND stop_sequence > 0
        AND regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AND regexp_matches(stop_id, '[^\t-\r\x85\pZ]')
    WINDOW visit AS (PARTITION BY trip_id, start_date, stop_sequence)
    QUALIFY row_number() OVER (visit ORDER BY batch_time DESC, trip_update_id DESC) = 1
),
gains AS (
    SELECT here.stop_id AS from_stop_id, there.stop_id AS to_stop_id, there.delay - here.delay AS gain
    FROM last_words AS here JOIN last_words AS there
        ON here.trip_id = there.trip_id AND here.start_date IS NOT DISTINCT FROM there.start_date
        AND here.stop_sequence = there.stop_sequence - 1
)
SELECT from_stop_id, to_stop_id, count(*) AS passages, avg(gain) AS avg_gain_seconds,
    median(gain) AS median_gain_seconds, max(gain) AS max_gain_seconds
FROM gains
GROUP BY ALL
