WITH judged AS (
    SELECT batch_id, vehicle_id,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS located,
        abs(timestamp_utc - floor(epoch(batch_time))) <= 600 AS recent,
        regexp_matches(vehicle_id, '[^\t-\r\x85\pZ]') AND count(*) OVER (PARTITION BY batch_id, vehicle_id) > 1 AS twice
    FROM vehicle_positions
)
SELECT batch_id, count(*) AS positions, count(*) FILTER (located IS NOT TRUE) AS unusable_positions,
    count(*) FILTER (recent IS NOT TRUE) AS stale_fixes, count(DISTINCT vehicle_id) FILTER (twice) AS repeated_vehicles
FROM judged
GROUP BY ALL
