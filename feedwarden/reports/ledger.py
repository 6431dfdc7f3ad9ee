"""Listings and summaries of the ingestion ledger: load status and record counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.functions.numbers import rounded_ratio_sql
from feedwarden.schemas import FEED_KEY, RAIL_SOURCE, TRANSIT_SOURCE

BATCH_COLUMNS = ("batch_id", *FEED_KEY, "batch_time", "record_count")
BATCH_COLUMNS_SQL = ", ".join(BATCH_COLUMNS)

SUCCEEDED = "status <=> 'success'"
FAILED = "status <=> 'failed'"
SUCCESS_RATE_SQL = rounded_ratio_sql(f"100 * count_if({SUCCEEDED})", "count(*)")

# Non-aggregated views, from full batch details down to the columns needed for a trend chart.
_MONITOR_SQL = f"SELECT {BATCH_COLUMNS_SQL}, status, error_message, created_at FROM $ingestion_batches"
LISTINGS = {
    "ingestion_batch_summary": f"""
        SELECT {BATCH_COLUMNS_SQL}, status, error_message, raw_file_path, processed_file_path, created_at FROM $ingestion_batches
    """,
    "combined_batch_monitor": _MONITOR_SQL,
    "transit_batch_summary": f"{_MONITOR_SQL} WHERE source_name = '{TRANSIT_SOURCE}'",
    "dashboard_combined_batch_trend": f"SELECT {BATCH_COLUMNS_SQL}, status, error_message FROM $ingestion_batches",
    "dashboard_rail_batch_trend": f"""
        SELECT batch_id, batch_time, record_count, status, endpoint_name
        FROM $ingestion_batches
        WHERE source_name = '{RAIL_SOURCE}'
    """,
}

VIEWS = {
    **LISTINGS,
    # Late-arriving batches are ordered by poll time, not by when they were logged.
    "batch_record_trend": f"""
        SELECT {BATCH_COLUMNS_SQL}, status FROM $ingestion_batches WHERE source_name = $source ORDER BY batch_time, batch_id
    """,
    # For an empty ledger, every metric except `total_batches` is null.
    "dashboard_overview_kpis": f"""
        SELECT count(*) AS total_batches, sum(record_count) AS total_records_processed,
            sum(int({SUCCEEDED})) AS successful_batches, sum(int({FAILED})) AS failed_batches,
            {SUCCESS_RATE_SQL} AS batch_success_rate_percent, max(batch_time) AS latest_batch_time
        FROM $ingestion_batches
    """,
    # Failed batches are included with a record count of zero.
    "dashboard_source_summary": f"""
        SELECT source_name, endpoint_name, count(*) AS total_batches, sum(record_count) AS total_records_processed,
            {", ".join(f"{agg_func}(record_count) AS {agg_func}_records_per_batch" for agg_func in ("avg", "min", "max"))},
            count_if({SUCCEEDED}) AS successful_batches, count_if({FAILED}) AS failed_batches,
            max(batch_time) AS latest_batch_time
        FROM $ingestion_batches
        GROUP BY ALL
    """,
}


def succeeded() -> Column:
    return F.expr(SUCCEEDED)


def failed() -> Column:
    return F.expr(FAILED)
