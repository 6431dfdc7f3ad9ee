WITH records AS (
    SELECT batch_id FROM train_snapshots UNION ALL SELECT batch_id FROM trip_updates
    UNION ALL SELECT batch_id FROM vehicle_positions UNION ALL SELECT batch_id FROM service_alerts
),
stored AS (SELECT batch_id, count(*) AS found FROM records GROUP BY ALL),
checked AS (
    SELECT batch_id, count(*) AS checks, sum(issue_count) FILTER (check_name = 'total_rows')::BIGINT AS checked_rows
    FROM quality_checks
    GROUP BY ALL
),
logged AS (
    SELECT *, bool_or(status = 'failed') OVER (PARTITION BY source_name, endpoint_name, batch_time) AS poll_failed
    FROM ingestion_batches
),
batches AS (
    SELECT *, coalesce(found, 0) AS stored_rows
    FROM logged FULL JOIN stored USING (batch_id) FULL JOIN checked USING (batch_id)
),
findings AS (
    SELECT batch_id, unnest([
        CASE WHEN batch_time IS NULL THEN 'no_ledger_row' WHEN record_count IS NULL THEN 'no_count' END,
        CASE WHEN stored_rows < record_count THEN 'rows_missing' WHEN stored_rows > record_count THEN 'rows_extra' END,
        CASE WHEN checked_rows <> record_count THEN 'check_mismatch' END,
        CASE WHEN status = 'success' AND checks IS NULL
            AND (endpoint_name ^@ 'current_trains' OR endpoint_name ^@ 'trip_updates') THEN 'checks_missing' END,
        CASE WHEN status = 'success' AND poll_failed THEN 'also_failed' END
    ]) AS problem, record_count, stored_rows, checked_rows
    FROM batches
)
SELECT * FROM findings WHERE problem IS NOT NULL
