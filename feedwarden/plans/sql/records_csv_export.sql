SELECT batch_id, nullif(train_status, '') AS train_status, train_latitude, train_longitude,
    nullif(train_code, '') AS train_code, nullif(train_date, '') AS train_date,
    nullif(public_message, '') AS public_message, nullif(direction, '') AS direction, batch_time
FROM train_snapshots
