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
checked AS (SELECT batch_id, list(status) AS outcomes FROM quality_checks GROUP BY ALL),
batches AS (
    SELECT *, CASE WHEN 'fail' IN outcomes THEN 'red' WHEN 'warning' IN outcomes THEN 'amber' ELSE 'green' END AS colour
    FROM ingestion_batches LEFT JOIN rated USING (batch_id) LEFT JOIN checked USING (batch_id)
)
SELECT source_name, endpoint_name, batch_time::DATE AS batch_date, count(*) AS total_batches,
    count(*) FILTER (status = 'failed') AS failed_batches,
    count(*) FILTER (status = 'success' AND record_count = 0) AS empty_batches,
    sum(coalesce(record_count, 0))::BIGINT AS total_records,
    count(*) FILTER (colour = 'red') AS red_batches, count(*) FILTER (colour = 'amber') AS amber_batches,
    count(*) FILTER (volume_status LIKE '%warning') AS volume_warnings,
    count(*) FILTER (record_count > 0 AND colour = 'green' AND volume_status NOT LIKE '%warning') AS trusted_batches,
    100 * trusted_batches / total_batches AS trusted_percent
FROM batches
GROUP BY source_name, endpoint_name, batch_date
