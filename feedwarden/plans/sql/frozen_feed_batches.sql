WITH records AS (
    SELECT batch_id, json_array(*COLUMNS(* EXCLUDE (trip_update_id, batch_id, batch_time, created_at)))::TEXT AS record
    FROM trip_updates
),
contents AS (SELECT batch_id, list(record ORDER BY record) AS content FROM records GROUP BY ALL),
compared AS (
    SELECT *, content IS NOT DISTINCT FROM lag(content) OVER feed AS frozen
    FROM ingestion_batches JOIN contents USING (batch_id)
    WINDOW feed AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id)
)
SELECT batch_id, source_name, endpoint_name, batch_time, len(content) AS stored_rows,
    last_value(if(frozen, NULL, batch_id) IGNORE NULLS) OVER feed AS first_batch_id,
    date_sub('second', max(if(frozen, NULL, batch_time)) OVER feed, batch_time) AS frozen_seconds
FROM compared
WINDOW feed AS (PARTITION BY source_name, endpoint_name ORDER BY batch_time, batch_id)
QUALIFY frozen
