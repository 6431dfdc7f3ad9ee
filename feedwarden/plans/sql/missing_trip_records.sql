SELECT * EXCLUDE (schedule_relationship, arrival_time_utc, departure_time_utc, created_at)
FROM trip_updates
WHERE coalesce(trim(trip_id, ' '), '') = ''
