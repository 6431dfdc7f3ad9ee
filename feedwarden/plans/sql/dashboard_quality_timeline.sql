SELECT batch_id, source_name,
    (SELECT endpoint_name FROM ingestion_batches WHERE batch_id = logged.batch_id) AS endpoint_name,
    check_name, status, issue_count, batch_time
FROM quality_checks AS logged
