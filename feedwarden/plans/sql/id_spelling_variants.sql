WITH ids AS (
    SELECT 'route' AS id_kind, route_id AS spelling FROM trip_updates
    UNION ALL
    SELECT 'stop', stop_id FROM trip_updates
)
SELECT id_kind, spelling, count(*) AS spelling_rows,
    first(spelling) OVER (
        PARTITION BY id_kind, upper(regexp_replace(spelling, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        ORDER BY spelling_rows DESC, spelling
    ) AS usual_spelling
FROM ids
WHERE regexp_matches(spelling, '[^\t-\r\x85\pZ]')
GROUP BY id_kind, spelling
QUALIFY spelling <> usual_spelling
