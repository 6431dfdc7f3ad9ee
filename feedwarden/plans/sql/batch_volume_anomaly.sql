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
)
SELECT batch_id, source_name, endpoint_name, batch_time, record_count, previous_avg_record_count,
    record_count - total / counted AS record_count_difference, volume_status
FROM ingestion_batches JOIN rated USING (batch_id)
