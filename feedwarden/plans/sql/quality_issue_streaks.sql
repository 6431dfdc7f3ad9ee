WITH outcomes AS (
    SELECT batch_id, check_name, max(issue_count) AS issues, count(*) FILTER (status IN ('warning', 'fail')) > 0 AS bad
    FROM quality_checks
    WHERE check_name IS NOT NULL
    GROUP BY ALL
),
ordered AS (
    SELECT *, count(*) FILTER (NOT bad) OVER series AS good_before, lead(batch_id) OVER series IS NULL AS is_last
    FROM outcomes JOIN ingestion_batches USING (batch_id)
    WINDOW series AS (PARTITION BY source_name, endpoint_name, check_name ORDER BY batch_time, batch_id)
)
SELECT first(batch_id ORDER BY batch_time, batch_id) AS first_batch_id, check_name, source_name, endpoint_name,
    min(batch_time) AS started_at, max(batch_time) AS ended_at, count(*) AS batches, max(issues) AS max_issue_count,
    bool_or(is_last) AS still_open
FROM ordered
WHERE bad
GROUP BY source_name, endpoint_name, check_name, good_before
HAVING batches >= 3
