WITH sightings AS (
    SELECT *, if(regexp_full_match(train_status, '[NRTnrt]'), upper(train_status), 'unknown') AS train_state
    FROM train_snapshots
    WHERE regexp_matches(train_code, '[^\t-\r\x85\pZ]')
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY train_code, train_date, batch_time)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY train_code, train_date ORDER BY batch_time)
        - row_number() OVER (PARTITION BY train_code, train_date, train_state ORDER BY batch_time) AS run
    FROM sightings
)
SELECT train_code, train_date, min(batch_time) AS valid_from, train_state, max(batch_time) AS last_seen,
    lead(valid_from) OVER (PARTITION BY train_code, train_date ORDER BY valid_from) AS valid_to, count(*) AS sightings
FROM numbered
GROUP BY train_code, train_date, train_state, run
