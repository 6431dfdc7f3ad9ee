WITH listed AS (
    SELECT batch_id, list_distinct(list(if(named, json_array(trip_id, start_date), NULL))) AS trips
    FROM (SELECT *, regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AS named FROM trip_updates)
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(batch_id) OVER feed AS previous_batch_id, lag(trips) OVER feed AS earlier,
        lead(trips, 1, []) OVER feed AS later
    FROM ingestion_batches JOIN listed USING (batch_id)
    WINDOW feed AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id)
)
SELECT batch_id, source_name, endpoint_name, batch_time, previous_batch_id,
    len([trip FOR trip IN trips IF trip IN earlier]) AS kept_trips,
    len([trip FOR trip IN trips IF trip NOT IN earlier]) AS new_trips,
    len([trip FOR trip IN earlier IF trip NOT IN trips]) AS gone_trips,
    len([trip FOR trip IN earlier IF trip NOT IN trips AND trip IN later]) AS returning_trips
FROM compared
WHERE previous_batch_id IS NOT NULL
