WITH records AS (
    SELECT 'train_snapshots' AS table_name, * EXCLUDE (snapshot_id) FROM train_snapshots
    UNION ALL BY NAME SELECT 'trip_updates' AS table_name, * EXCLUDE (trip_update_id) FROM trip_updates
    UNION ALL BY NAME SELECT 'vehicle_positions' AS table_name, * EXCLUDE (vehicle_position_id) FROM vehicle_positions
    UNION ALL BY NAME SELECT 'service_alerts' AS table_name, * EXCLUDE (service_alert_id) FROM service_alerts
), cells AS (
    FROM (
        SELECT batch_time::DATE AS batch_date, COLUMNS(* EXCLUDE (batch_id, batch_time, created_at))::TEXT FROM records
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, batch_date))))
), measured AS (
    SELECT *, data_type = 'VARCHAR' AS is_text, if(is_text, length(cell), TRY_CAST(cell AS DOUBLE)) AS measure
    FROM cells JOIN information_schema.columns USING (table_name, column_name)
), profiles AS (
    SELECT table_name, batch_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(*) FILTER (NOT regexp_matches(cell, '[^\t-\r\x85\pZ]')) AS blank_count,
        count(*) FILTER (NOT is_text AND measure = 0) AS zero_count, count(DISTINCT cell) AS distinct_count,
        min(measure) AS min_value, max(measure) AS max_value, (null_count + blank_count) / row_count AS missing_share
    FROM measured
    GROUP BY table_name, batch_date, column_name
)
SELECT *, lag(missing_share) OVER (PARTITION BY table_name, column_name ORDER BY batch_date) AS previous_missing_share
FROM profiles
