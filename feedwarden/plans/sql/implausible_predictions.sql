WITH findings AS (
    SELECT trip_update_id, unnest([
        if(abs(arrival_delay_seconds::BIGINT) >= 3600, 'wild_arrival_delay', NULL),
        if(abs(departure_delay_seconds::BIGINT) >= 3600, 'wild_departure_delay', NULL),
        if(abs(nullif(arrival_time_utc, 0) - floor(epoch(batch_time))) > 86400, 'wild_arrival_time', NULL),
        if(abs(nullif(departure_time_utc, 0) - floor(epoch(batch_time))) > 86400, 'wild_departure_time', NULL),
        if(0 < departure_time_utc AND departure_time_utc < arrival_time_utc, 'departs_before_arrival', NULL)
    ]) AS problem, batch_id, COLUMNS('^arrival_|^departure_')
    FROM trip_updates
)
SELECT * FROM findings WHERE problem IS NOT NULL
