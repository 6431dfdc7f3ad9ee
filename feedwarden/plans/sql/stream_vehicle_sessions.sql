WITH gaps AS (
    SELECT *, batch_time - lag(batch_time) OVER (PARTITION BY vehicle_id ORDER BY batch_time) AS silence
    FROM vehicle_positions
    WHERE regexp_matches(vehicle_id, '[^\t-\r\x85\pZ]')
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE) OVER (PARTITION BY vehicle_id ORDER BY batch_time) AS run
    FROM gaps
)
SELECT vehicle_id, min(batch_time) AS session_start, max(batch_time) AS session_end, count(*) AS reports,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_positions, max(speed) AS max_speed
FROM numbered
GROUP BY vehicle_id, run
