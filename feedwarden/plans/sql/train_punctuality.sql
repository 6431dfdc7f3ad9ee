WITH messages AS (
    SELECT *, regexp_extract(
        split_part(public_message, chr(10), 1),
        '(?s)^.+?: (.+?) to (.+?), (-?[0-9]{1,6}) min behind$', ['origin', 'destination', 'delay']
    ) AS said
    FROM train_snapshots
    WHERE regexp_matches(train_code, '[^\t-\r\x85\pZ]') AND train_status IN ('R', 'r', 'T', 't')
), last_words AS (
    SELECT said.origin, said.destination, said.delay::INT AS delay, train_status
    FROM messages
    WHERE said.delay <> ''
    QUALIFY row_number() OVER (PARTITION BY train_code, train_date ORDER BY batch_time DESC, snapshot_id DESC) = 1
)
SELECT origin, destination, count(*) AS trains, count(*) FILTER (train_status IN ('T', 't')) AS ended_trains,
    count(*) FILTER (delay > 5) AS trains_over_5_mins_late, avg(delay) AS avg_delay_minutes,
    max(delay) AS max_delay_minutes
FROM last_words
GROUP BY ALL
