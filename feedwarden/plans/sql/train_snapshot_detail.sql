SELECT snapshot_id, batch_id, train_code, train_status, train_latitude, train_longitude, train_date, direction,
    public_message, batch_time, created_at,
    (train_latitude IS NULL OR train_longitude IS NULL)::INT AS missing_coordinate_flag
FROM train_snapshots
