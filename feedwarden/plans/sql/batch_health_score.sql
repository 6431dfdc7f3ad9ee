WITH checked AS (SELECT batch_id, histogram(status) AS tally, count(*) AS checks FROM quality_checks GROUP BY ALL)
SELECT batch_id, source_name, endpoint_name, batch_time, record_count, status AS batch_status,
    coalesce(checks, 0) AS total_checks, coalesce(tally['pass'], 0)::BIGINT AS passed_checks,
    coalesce(tally['warning'], 0)::BIGINT AS warning_checks, coalesce(tally['fail'], 0)::BIGINT AS failed_checks,
    CASE WHEN failed_checks > 0 THEN 'red' WHEN warning_checks > 0 THEN 'amber' ELSE 'green' END AS health_status
FROM ingestion_batches LEFT JOIN checked USING (batch_id)
WHERE source_name = 'rail'
