"""Quality check reports: check listings, batch health status, and persistent issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.sequences import runs
from feedwarden.reports.ledger import BATCH_COLUMNS_SQL
from feedwarden.schemas import BATCH_ORDER, CHECK_FIELDS, FEED_KEY, TRANSIT_SOURCE

HAS_ISSUES_SQL = "status IN ('warning', 'fail')"

# Aggregates computed over the checks of each batch.
CHECK_COUNT_AGGREGATES = {
    "total_checks": "count(*)",
    "passed_checks": "count_if(status = 'pass')",
    "warning_checks": "count_if(status = 'warning')",
    "failed_checks": "count_if(status = 'fail')",
    "issues_found": f"sum(issue_count) FILTER (WHERE {HAS_ISSUES_SQL})",
}

MIN_STREAK_BATCHES = 3


def health_status_sql(failed_checks: str, warning_checks: str) -> str:
    """Return SQL for the health status: red if any check failed, amber if any warned, otherwise green.

    A failed batch has no checks, so it is green.
    """
    return f"if({failed_checks} > 0, 'red', if({warning_checks} > 0, 'amber', 'green'))"


def batch_health_sql(batches: str, checks: str) -> str:
    """Return SQL that adds the `CHECK_COUNT_AGGREGATES` columns and `health_status` to ledger rows."""
    aggregates_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in CHECK_COUNT_AGGREGATES.items()
    )
    zero_filled_sql = ", ".join(
        f"zeroifnull(tally.{name}) AS {name}" for name in CHECK_COUNT_AGGREGATES
    )
    return f"""
        SELECT batch.*, {zero_filled_sql}, {health_status_sql("tally.failed_checks", "tally.warning_checks")} AS health_status
        FROM {batches} AS batch
        LEFT JOIN (SELECT batch_id, {aggregates_sql} FROM {checks} GROUP BY ALL) AS tally ON tally.batch_id = batch.batch_id
    """


_CHECK_FIELDS_SQL = ", ".join(CHECK_FIELDS)
LISTING_VIEWS = {
    "quality_check_summary": f"""
        SELECT check_id, batch_id, source_name, {_CHECK_FIELDS_SQL}, batch_time, created_at FROM $quality_checks
    """,
    "transit_quality_summary": f"""
        SELECT check_id, batch_id, {_CHECK_FIELDS_SQL}, batch_time, created_at
        FROM $quality_checks
        WHERE source_name = '{TRANSIT_SOURCE}'
    """,
}

VIEWS = {
    **LISTING_VIEWS,
    # Checks for the most recently logged batch. Empty if that batch failed.
    "latest_quality_status": f"""
        SELECT batch_id, source_name, {_CHECK_FIELDS_SQL}, batch_time
        FROM $quality_checks
        WHERE batch_id = (SELECT max(batch_id) FROM $ingestion_batches WHERE source_name = $source)
    """,
    "batch_health_score": f"""
        SELECT {BATCH_COLUMNS_SQL}, status AS batch_status, total_checks, passed_checks, warning_checks, failed_checks,
            health_status
        FROM ({batch_health_sql("$ingestion_batches", "$quality_checks")})
        WHERE source_name = $source
    """,
    "dashboard_quality_issue_summary": f"""
        SELECT source_name, check_name, status, count(*) AS check_runs, sum(issue_count) AS total_issue_count,
            avg(issue_count) AS avg_issue_count, max(issue_count) AS max_issue_count,
            max(batch_time) AS latest_check_time
        FROM $quality_checks
        WHERE {HAS_ISSUES_SQL}
        GROUP BY ALL
    """,
    # `endpoint_name` is null when the batch is missing from the ledger.
    "dashboard_quality_timeline": """
        SELECT batch_id, source_name, endpoint_name, check_name, status, issue_count, batch_time
        FROM $quality_checks
        LEFT JOIN (SELECT batch_id, endpoint_name FROM $ingestion_batches) USING (batch_id)
    """,
}


def found_issues() -> Column:
    return F.expr(HAS_ISSUES_SQL)


def with_health(ledger: DataFrame, checks: DataFrame) -> DataFrame:
    """Add the `CHECK_COUNT_AGGREGATES` columns and `health_status` to each batch."""
    return ledger.sparkSession.sql(
        batch_health_sql("{ledger}", "{checks}"), ledger=ledger, checks=checks
    )


def issue_streaks(
    ledger: DataFrame, checks: DataFrame, min_batches: int = MIN_STREAK_BATCHES
) -> DataFrame:
    """Return runs of consecutive batches per feed in which the same check found issues.

    Batches that did not run the check are skipped.
    """
    check_results = (
        checks.filter(F.col("check_name").isNotNull())
        .groupBy("batch_id", "check_name")
        .agg(
            (F.count_if(found_issues()) > 0).alias("bad"),
            F.max("issue_count").alias("max_issue_count"),
        )
        .join(ledger.select(*FEED_KEY, *BATCH_ORDER), "batch_id")
    )
    streaks = runs(
        check_results,
        [*FEED_KEY, "check_name"],
        BATCH_ORDER,
        "bad",
        maxima=["max_issue_count"],
    )
    return streaks.filter(F.col("bad") & (F.col("length") >= min_batches)).select(
        F.col("first.batch_id").alias("first_batch_id"),
        "check_name",
        *FEED_KEY,
        F.col("first.batch_time").alias("started_at"),
        F.col("last.batch_time").alias("ended_at"),
        F.col("length").alias("batches"),
        "max_issue_count",
        F.col("next").isNull().alias("still_open"),
    )
