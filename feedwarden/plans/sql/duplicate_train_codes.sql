SELECT batch_id, train_code, count(train_code) AS duplicate_count
FROM train_snapshots
GROUP BY ALL
HAVING duplicate_count > 1
