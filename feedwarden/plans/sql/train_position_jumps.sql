WITH sightings AS (
    SELECT *, radians(train_latitude) AS phi, radians(train_longitude) AS theta
    FROM train_snapshots
    WHERE regexp_matches(train_code, '[^\t-\r\x85\pZ]')
        AND abs(train_latitude) <= 90 AND abs(train_longitude) <= 180 AND (train_latitude, train_longitude) <> (0, 0)
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY train_code, train_date, batch_time)
)
SELECT snapshot_id, lag(snapshot_id) OVER train AS previous_snapshot_id, train_code, train_date, batch_time,
    2 * 6371 * asin(sqrt(
        sin((phi - lag(phi) OVER train) / 2) ^ 2
        + cos(phi) * cos(lag(phi) OVER train) * sin((theta - lag(theta) OVER train) / 2) ^ 2
    )) AS distance_km,
    distance_km * 3600 / epoch(batch_time - lag(batch_time) OVER train) AS speed_kmh
FROM sightings
WINDOW train AS (PARTITION BY train_code, train_date ORDER BY batch_time)
QUALIFY speed_kmh > 250
