"""Monitoring reports that combine load status, check results, volume and freshness."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.groups import union_with_label
from feedwarden.reports.freshness import LATEST_FRESHNESS_SQL, latest_success_aggregate
from feedwarden.reports.health import found_issues, batch_health_sql, with_health
from feedwarden.reports.ledger import (
    BATCH_COLUMNS_SQL,
    SUCCESS_RATE_SQL,
    failed,
    succeeded,
)
from feedwarden.reports.volume import (
    HIGH_VOLUME,
    LOW_VOLUME,
    has_volume_warning,
    volume_rating_sql,
    with_volume_rating,
)
from feedwarden.schemas import FEED_KEY

_SOURCE_VOLUME_RATING_SQL = volume_rating_sql(
    "(SELECT * FROM $ingestion_batches WHERE source_name = $source)"
)

# Health and volume status per batch, joined to the current freshness of its feed. Null-safe join keys stop the join
# from reusing the freshness aggregate's partitioning, so adaptive query execution can split a skewed feed.
VIEWS = {"operational_monitoring_summary": f"""
        SELECT {BATCH_COLUMNS_SQL}, status AS batch_status, health_status, minutes_since_last_success, freshness_status,
            volume_status, previous_avg_record_count, record_count_difference
        FROM ({batch_health_sql(f"({_SOURCE_VOLUME_RATING_SQL})", "$quality_checks")})
        LEFT JOIN ({LATEST_FRESHNESS_SQL}) AS feed(source, endpoint, latest, minutes_since_last_success, freshness_status)
            ON feed.source <=> source_name AND feed.endpoint <=> endpoint_name
    """}


def dashboard_metrics(load_view: Callable[[str], DataFrame]) -> DataFrame:
    """Return dashboard metrics per feed, using `load_view` to read reporting views by name."""
    issue_dfs = {
        "problem_checks": load_view("dashboard_quality_timeline").filter(
            found_issues()
        ),
        "missing_coordinate_rows": load_view("missing_coordinate_records"),
        "missing_trip_rows": load_view("missing_trip_records"),
    }
    issues = union_with_label(
        "finding", {name: df.select("batch_id") for name, df in issue_dfs.items()}
    )
    by_batch = issues.groupBy("batch_id").agg(
        *(F.count_if(F.col("finding") == name).alias(name) for name in issue_dfs)
    )
    by_feed = by_batch.join(load_view("combined_batch_monitor"), "batch_id").groupBy(
        *FEED_KEY
    )
    latest_success = load_view("latest_ingestion_freshness").select(
        *FEED_KEY, F.col("latest_batch_time").alias("latest_success_time")
    )
    return (
        load_view("dashboard_source_summary")
        .select(*FEED_KEY, "total_batches", "failed_batches", "total_records_processed")
        .join(latest_success, list(FEED_KEY), "left")
        .join(
            by_feed.agg(*(F.sum(name).alias(name) for name in issue_dfs)),
            list(FEED_KEY),
            "left",
        )
        .fillna(0, list(issue_dfs))
    )


def daily_scorecard(ledger: DataFrame, checks: DataFrame) -> DataFrame:
    """Return batch counts and the percentage of trusted batches per feed and day.

    A batch is trusted if it loaded successfully, is non-empty, passed its checks and has no volume warning.
    """
    record_count = F.col("record_count")
    trusted_count = F.count_if(
        succeeded()
        & (record_count > 0)
        & (F.col("health_status") == "green")
        & ~has_volume_warning()
    )
    return (
        _with_health_and_volume(ledger, checks)
        .groupBy(*FEED_KEY, F.to_date("batch_time").alias("batch_date"))
        .agg(
            F.count("*").alias("total_batches"),
            F.count_if(failed()).alias("failed_batches"),
            F.count_if(succeeded() & (record_count == 0)).alias("empty_batches"),
            F.coalesce(F.sum(record_count), F.lit(0)).alias("total_records"),
            *_health_status_counts(),
            F.count_if(has_volume_warning()).alias("volume_warnings"),
            trusted_count.alias("trusted_batches"),
            (trusted_count * 100 / F.count("*")).alias("trusted_percent"),
        )
    )


def summarize_feed_quality(ledger: DataFrame, checks: DataFrame) -> DataFrame:
    """Summarize load status, record counts, health and volume warnings per feed over its full history."""
    return (
        _with_health_and_volume(ledger, checks)
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("total_batches"),
            F.count_if(succeeded()).alias("successful_batches"),
            F.count_if(failed()).alias("failed_batches"),
            F.sum("record_count").alias("total_records_processed"),
            F.expr(SUCCESS_RATE_SQL).alias("batch_success_rate_percent"),
            *_health_status_counts(),
            F.count_if(F.col("volume_status") == LOW_VOLUME).alias(
                "low_volume_batches"
            ),
            F.count_if(F.col("volume_status") == HIGH_VOLUME).alias(
                "high_volume_batches"
            ),
            latest_success_aggregate(),
        )
    )


def _with_health_and_volume(ledger: DataFrame, checks: DataFrame) -> DataFrame:
    return with_health(with_volume_rating(ledger), checks)


def _health_status_counts() -> list[Column]:
    return [
        F.count_if(F.col("health_status") == status).alias(f"{status}_batches")
        for status in ("red", "amber")
    ]
