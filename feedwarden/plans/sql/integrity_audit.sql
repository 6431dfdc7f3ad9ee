SELECT * FROM (VALUES
    ('ingestion_batches', 'repeated_key', 'batch_id',
        (SELECT count(*) FROM (FROM ingestion_batches QUALIFY count(*) OVER (PARTITION BY batch_id) > 1))),
    ('ingestion_batches', 'null_value', 'source_name',
        (SELECT count(*) FROM ingestion_batches WHERE source_name IS NULL)),
    ('ingestion_batches', 'null_value', 'endpoint_name',
        (SELECT count(*) FROM ingestion_batches WHERE endpoint_name IS NULL)),
    ('ingestion_batches', 'null_value', 'batch_time',
        (SELECT count(*) FROM ingestion_batches WHERE batch_time IS NULL)),
    ('ingestion_batches', 'too_long', 'source_name',
        (SELECT count(*) FROM ingestion_batches WHERE length(source_name) > 100)),
    ('ingestion_batches', 'too_long', 'endpoint_name',
        (SELECT count(*) FROM ingestion_batches WHERE length(endpoint_name) > 150)),
    ('ingestion_batches', 'too_long', 'status',
        (SELECT count(*) FROM ingestion_batches WHERE length(status) > 50)),
    ('quality_checks', 'repeated_key', 'check_id',
        (SELECT count(*) FROM (FROM quality_checks QUALIFY count(*) OVER (PARTITION BY check_id) > 1))),
    ('quality_checks', 'orphan', 'batch_id',
        (SELECT count(*) FROM quality_checks ANTI JOIN ingestion_batches USING (batch_id))),
    ('quality_checks', 'too_long', 'source_name',
        (SELECT count(*) FROM quality_checks WHERE length(source_name) > 100)),
    ('quality_checks', 'too_long', 'check_name',
        (SELECT count(*) FROM quality_checks WHERE length(check_name) > 150)),
    ('quality_checks', 'too_long', 'status',
        (SELECT count(*) FROM quality_checks WHERE length(status) > 50)),
    ('train_snapshots', 'repeated_key', 'snapshot_id',
        (SELECT count(*) FROM (FROM train_snapshots QUALIFY count(*) OVER (PARTITION BY snapshot_id) > 1))),
    ('train_snapshots', 'orphan', 'batch_id',
        (SELECT count(*) FROM train_snapshots ANTI JOIN ingestion_batches USING (batch_id))),
    ('train_snapshots', 'too_long', 'train_status',
        (SELECT count(*) FROM train_snapshots WHERE length(train_status) > 50)),
    ('train_snapshots', 'too_long', 'train_code',
        (SELECT count(*) FROM train_snapshots WHERE length(train_code) > 50)),
    ('train_snapshots', 'too_long', 'train_date',
        (SELECT count(*) FROM train_snapshots WHERE length(train_date) > 50)),
    ('train_snapshots', 'too_long', 'direction',
        (SELECT count(*) FROM train_snapshots WHERE length(direction) > 100)),
    ('trip_updates', 'repeated_key', 'trip_update_id',
        (SELECT count(*) FROM (FROM trip_updates QUALIFY count(*) OVER (PARTITION BY trip_update_id) > 1))),
    ('trip_updates', 'orphan', 'batch_id',
        (SELECT count(*) FROM trip_updates ANTI JOIN ingestion_batches USING (batch_id))),
    ('vehicle_positions', 'repeated_key', 'vehicle_position_id',
        (SELECT count(*) FROM (FROM vehicle_positions QUALIFY count(*) OVER (PARTITION BY vehicle_position_id) > 1))),
    ('vehicle_positions', 'orphan', 'batch_id',
        (SELECT count(*) FROM vehicle_positions ANTI JOIN ingestion_batches USING (batch_id))),
    ('service_alerts', 'repeated_key', 'service_alert_id',
        (SELECT count(*) FROM (FROM service_alerts QUALIFY count(*) OVER (PARTITION BY service_alert_id) > 1))),
    ('service_alerts', 'orphan', 'batch_id',
        (SELECT count(*) FROM service_alerts ANTI JOIN ingestion_batches USING (batch_id)))
) AS findings(table_name, rule, column_name, violation_count)
