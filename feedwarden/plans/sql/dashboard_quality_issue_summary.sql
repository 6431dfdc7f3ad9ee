SELECT source_name, check_name, status, count(*) AS check_runs, sum(issue_count)::BIGINT AS total_issue_count,
    avg(issue_count) AS avg_issue_count, max(issue_count) AS max_issue_count, max(batch_time) AS latest_check_time
FROM quality_checks
WHERE status IN ('warning', 'fail')
GROUP BY ALL
