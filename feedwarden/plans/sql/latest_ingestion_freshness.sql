SELECT source_name, endpoint_name, max(batch_time) AS latest_batch_time,
    epoch(TIMESTAMP '2025-03-17' - latest_batch_time) / 60 AS minutes_since_last_success,
    CASE WHEN minutes_since_last_success > 30 THEN 'stale' WHEN minutes_since_last_success > 10 THEN 'warning'
        ELSE 'fresh' END AS freshness_status
FROM ingestion_batches
WHERE status = 'success'
GROUP BY source_name, endpoint_name
