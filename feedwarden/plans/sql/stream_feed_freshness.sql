WITH batches AS (
    SELECT *, max(batch_time) OVER () AS clock,
        max(batch_time) FILTER (status = 'success') OVER (PARTITION BY source_name, endpoint_name) AS success
    FROM ingestion_batches
)
SELECT source_name, endpoint_name, max(batch_time) AS latest_batch_time, success AS latest_success_time,
    count(*) FILTER (status = 'failed' AND (success IS NULL OR batch_time > success)) AS failures_since_success,
    epoch(clock - success) / 60 AS minutes_since_last_success,
    CASE WHEN minutes_since_last_success <= 10 THEN 'fresh' WHEN minutes_since_last_success <= 30 THEN 'warning'
        ELSE 'stale' END AS freshness_status
FROM batches
GROUP BY source_name, endpoint_name, success, clock
