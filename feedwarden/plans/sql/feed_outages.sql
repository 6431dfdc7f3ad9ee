WITH outcomes AS (
    SELECT *, count(*) FILTER (status = 'success') OVER feed AS successes_before,
        min(batch_time) FILTER (status = 'success') OVER (feed ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS recovered_at
    FROM ingestion_batches
    WINDOW feed AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id)
)
SELECT first(batch_id ORDER BY batch_time, batch_id) AS first_batch_id, source_name, endpoint_name,
    min(batch_time) AS started_at, max(batch_time) AS last_failed_at, count(*) AS failed_batches, recovered_at,
    date_sub('second', started_at, recovered_at) AS outage_seconds
FROM outcomes
WHERE status = 'failed'
GROUP BY source_name, endpoint_name, successes_before, recovered_at
