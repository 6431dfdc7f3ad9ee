SELECT * EXCLUDE (check_id, created_at)
FROM quality_checks
WHERE batch_id = (SELECT max(batch_id) FILTER (source_name = 'rail') FROM ingestion_batches)
