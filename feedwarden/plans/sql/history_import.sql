WITH stored(table_name, batch_time) AS (
    SELECT 'ingestion_batches', batch_time FROM ingestion_batches
    UNION ALL SELECT 'quality_checks', batch_time FROM quality_checks
    UNION ALL SELECT 'train_snapshots', batch_time FROM train_snapshots
    UNION ALL SELECT 'trip_updates', batch_time FROM trip_updates
    UNION ALL SELECT 'vehicle_positions', batch_time FROM vehicle_positions
    UNION ALL SELECT 'service_alerts', batch_time FROM service_alerts
)
SELECT table_name, batch_time::DATE AS batch_date, count(*) AS row_count FROM stored GROUP BY ALL
