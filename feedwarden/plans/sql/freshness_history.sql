WITH spans AS (
    SELECT source_name, endpoint_name, epoch(date_trunc('second', batch_time)) AS since,
        lead(since, 1, epoch(TIMESTAMP '2025-03-17')) OVER feed AS until
    FROM ingestion_batches
    WHERE status = 'success' AND batch_time < TIMESTAMP '2025-03-17'
    WINDOW feed AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time)
),
ages AS (
    SELECT *, greatest(since, day * 86400) - since AS youngest, least(until, (day + 1) * 86400) - since AS oldest
    FROM (SELECT *, unnest(range(floor(since / 86400)::BIGINT, ceil(until / 86400)::BIGINT)) AS day FROM spans)
)
SELECT source_name, endpoint_name, DATE '1970-01-01' + day::INT AS calendar_date,
    sum(least(oldest, 600) - least(youngest, 600))::BIGINT AS fresh_seconds,
    sum(least(oldest, 1800) - least(youngest, 1800))::BIGINT - fresh_seconds AS warning_seconds,
    sum(oldest - youngest)::BIGINT - fresh_seconds - warning_seconds AS stale_seconds
FROM ages
GROUP BY source_name, endpoint_name, day
