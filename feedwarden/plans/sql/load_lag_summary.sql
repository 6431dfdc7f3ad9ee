WITH lags AS (SELECT *, date_sub('second', batch_time, created_at) AS seconds FROM ingestion_batches)
SELECT source_name, endpoint_name, batch_time::DATE AS batch_date, count(*) AS batches,
    count(*) FILTER (seconds > 600) AS late_batches, avg(seconds) AS avg_lag_seconds, max(seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
