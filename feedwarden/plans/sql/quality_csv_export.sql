SELECT batch_id, nullif(source_name, '') AS source_name, nullif(check_name, '') AS check_name, issue_count,
    nullif(status, '') AS status, nullif(details, '') AS details, batch_time
FROM quality_checks
