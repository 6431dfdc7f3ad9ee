WITH failures AS (
    SELECT *, trim(split_part(error_message, chr(10), 1), ' ') AS first_line,
        translate(first_line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM ingestion_batches
    WHERE status = 'failed'
)
SELECT source_name, coalesce(nullif(regexp_replace(lowered, '[0-9]+', '#', 'g'), ''), 'unknown') AS cause,
    count(*) AS failed_batches, count(DISTINCT endpoint_name) AS endpoints,
    min(batch_time) AS first_seen, max(batch_time) AS last_seen
FROM failures
GROUP BY ALL
