SELECT batch_id, trip_id, stop_id, arrival_time_utc, departure_time_utc, count(*) AS duplicate_count
FROM trip_updates
GROUP BY ALL
HAVING duplicate_count > 1
