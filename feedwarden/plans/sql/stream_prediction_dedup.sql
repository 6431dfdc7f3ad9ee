SELECT DISTINCT trip_id, start_date, stop_sequence, stop_id, COLUMNS('^arrival_|^departure_')
FROM trip_updates
WHERE regexp_matches(trip_id, '[^\t-\r\x85\pZ]') AND regexp_matches(stop_id, '[^\t-\r\x85\pZ]')
