SELECT source_name, endpoint_name, count(*) AS total_batches, sum(record_count)::BIGINT AS total_records_processed,
    avg(record_count) AS avg_records_per_batch,
    min(record_count) AS min_records_per_batch, max(record_count) AS max_records_per_batch,
    count(*) FILTER (status = 'success') AS successful_batches, count(*) FILTER (status = 'failed') AS failed_batches,
    max(batch_time) AS latest_batch_time
FROM ingestion_batches
GROUP BY ALL
