SELECT * EXCLUDE (raw_file_path, processed_file_path, error_message, created_at)
FROM ingestion_batches
WHERE source_name = 'rail'
ORDER BY batch_time, batch_id
