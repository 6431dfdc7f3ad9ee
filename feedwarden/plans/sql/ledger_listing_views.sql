WITH monitor AS (SELECT * EXCLUDE (raw_file_path, processed_file_path) FROM ingestion_batches),
stacked AS (
    SELECT 'combined_batch_monitor' AS view_name, * FROM monitor
    UNION ALL BY NAME
    SELECT 'ingestion_batch_summary' AS view_name, * FROM ingestion_batches
    UNION ALL BY NAME
    SELECT 'transit_batch_summary' AS view_name, * FROM monitor WHERE source_name = 'transit'
    UNION ALL BY NAME
    SELECT 'dashboard_combined_batch_trend' AS view_name, * EXCLUDE (created_at) FROM monitor
    UNION ALL BY NAME
    SELECT 'dashboard_rail_batch_trend' AS view_name, * EXCLUDE (source_name, error_message, created_at)
    FROM monitor WHERE source_name = 'rail'
)
SELECT * EXCLUDE (created_at), created_at FROM stacked
