SELECT count(*) AS total_batches, sum(record_count)::BIGINT AS total_records_processed,
    sum((status IS NOT DISTINCT FROM 'success')::INT)::BIGINT AS successful_batches,
    sum((status IS NOT DISTINCT FROM 'failed')::INT)::BIGINT AS failed_batches,
    -- Rounded half up in whole numbers, because DuckDB divides decimals as doubles.
    (20000 * successful_batches + total_batches) // (2 * total_batches) / 100 AS batch_success_rate_percent,
    max(batch_time) AS latest_batch_time
FROM ingestion_batches
