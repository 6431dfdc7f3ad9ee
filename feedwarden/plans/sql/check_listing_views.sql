SELECT 'quality_check_summary' AS view_name, * FROM quality_checks
UNION ALL
SELECT 'transit_quality_summary', * REPLACE (NULL AS source_name) FROM quality_checks WHERE source_name = 'transit'
