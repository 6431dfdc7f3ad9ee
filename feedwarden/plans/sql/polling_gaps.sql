WITH polls AS (
    SELECT DISTINCT source_name, endpoint_name, date_trunc('second', batch_time) AS resumed_at FROM ingestion_batches
),
intervals AS (
    SELECT source_name, endpoint_name,
        lag(resumed_at) OVER (PARTITION BY source_name, endpoint_name ORDER BY resumed_at) AS last_polled_at,
        resumed_at, date_sub('second', last_polled_at, resumed_at) AS gap_seconds
    FROM polls
)
SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY source_name, endpoint_name) AS usual_interval_seconds,
    round(gap_seconds / usual_interval_seconds)::BIGINT - 1 AS missed_polls
FROM intervals
QUALIFY missed_polls > 0
