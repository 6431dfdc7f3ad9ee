WITH rated AS (
    SELECT batch_id, sum(record_count) OVER recent AS total, count(record_count) OVER recent AS counted,
        total / counted AS previous_avg_record_count,
        CASE WHEN counted = 0 THEN 'not_enough_history'
            WHEN 5 * counted * record_count < 4 * total THEN 'low_volume_warning'
            WHEN 5 * counted * record_count > 6 * total THEN 'high_volume_warning'
            ELSE 'normal' END AS volume_status
    FROM ingestion_batches
    WHERE status = 'success'
    WINDOW recent AS (
        PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
),
checked AS (SELECT batch_id, list(status) AS outcomes FROM quality_checks GROUP BY ALL)
SELECT batch_id, source_name, endpoint_name, batch_time, record_count, status AS batch_status,
    CASE WHEN 'fail' IN outcomes THEN 'red' WHEN 'warning' IN outcomes THEN 'amber' ELSE 'green' END AS health_status,
    epoch(TIMESTAMP '2025-03-17' - max(batch_time) FILTER (status = 'success') OVER (PARTITION BY endpoint_name)) / 60
        AS minutes_since_last_success,
    CASE WHEN minutes_since_last_success > 30 THEN 'stale' WHEN minutes_since_last_success > 10 THEN 'warning'
        WHEN minutes_since_last_success <= 10 THEN 'fresh' END AS freshness_status,
    volume_status, previous_avg_record_count, record_count - total / counted AS record_count_difference
FROM ingestion_batches LEFT JOIN rated USING (batch_id) LEFT JOIN checked USING (batch_id)
WHERE source_name = 'rail'
