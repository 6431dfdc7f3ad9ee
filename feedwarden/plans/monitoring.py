"""Jobs that monitor feed availability, freshness, completeness and data quality using the ledger and check log."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import catalog
from feedwarden.operators.groups import union_with_label
from feedwarden.plans.defaults import AS_OF
from feedwarden.plans.viewing import run_view
from feedwarden.reports import cadence, failures, freshness, health, ledger, monitoring
from feedwarden.schemas import CHECKS, LEDGER, RAIL_SOURCE
from feedwarden.sources.tables import ALL_DAYS, Days, read_table


def ledger_listing_views(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Register the five ledger listings as temp views and return the union of their rows."""
    return _register_listing_views(spark, data_dir, ledger.LISTINGS, days)


def check_listing_views(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Register the two check log listings as temp views and return the union of their rows."""
    return _register_listing_views(spark, data_dir, health.LISTING_VIEWS, days)


def batch_record_trend(
    spark: SparkSession,
    data_dir: str,
    source_name: str = RAIL_SOURCE,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """List a source's batches in chronological order for charting record counts."""
    return run_view(
        spark, data_dir, "batch_record_trend", days, source_name=source_name
    )


def dashboard_overview_kpis(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute the overview KPIs: batches, records, successes, failures and success rate."""
    return run_view(spark, data_dir, "dashboard_overview_kpis", days)


def dashboard_source_summary(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Summarize batches, record volumes and failures per feed."""
    return run_view(spark, data_dir, "dashboard_source_summary", days)


def latest_ingestion_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = AS_OF,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Report the time since each feed's last successful load and classify it as fresh, warning or stale."""
    return run_view(spark, data_dir, "latest_ingestion_freshness", days, as_of=as_of)


def freshness_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = AS_OF,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Compute the time each feed spent in the fresh, warning and stale states per day."""
    return freshness.freshness_by_day(read_table(spark, data_dir, LEDGER, days), as_of)


def batch_volume_anomaly(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Compare the size of each successful batch with the rolling average of its feed's previous five."""
    return run_view(spark, data_dir, "batch_volume_anomaly", days)


def feed_outages(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Group consecutive failed batches into outages with a start time, duration and recovery time."""
    return failures.find_outages(read_table(spark, data_dir, LEDGER, days))


def polling_gaps(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find polls that were expected but never logged, for example because the collector was down."""
    return cadence.find_polling_gaps(read_table(spark, data_dir, LEDGER, days))


def load_lag_summary(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Summarize the lag between a poll and its ledger entry per feed and day."""
    return cadence.summarize_load_lag(read_table(spark, data_dir, LEDGER, days))


def failure_cause_summary(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count failed batches by normalized error message."""
    return failures.count_failure_causes(read_table(spark, data_dir, LEDGER, days))


def latest_quality_status(
    spark: SparkSession,
    data_dir: str,
    source_name: str = RAIL_SOURCE,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Return the check results for a source's most recently logged batch."""
    return run_view(
        spark, data_dir, "latest_quality_status", days, source_name=source_name
    )


def batch_health_score(
    spark: SparkSession,
    data_dir: str,
    source_name: str = RAIL_SOURCE,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Rate each batch of a source red, amber or green based on its check results."""
    return run_view(
        spark, data_dir, "batch_health_score", days, source_name=source_name
    )


def dashboard_quality_issue_summary(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Summarize how often each check found issues and how many it found."""
    return run_view(spark, data_dir, "dashboard_quality_issue_summary", days)


def dashboard_quality_timeline(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List every check result with its batch's endpoint for charting data quality over time."""
    return run_view(spark, data_dir, "dashboard_quality_timeline", days)


def quality_issue_streaks(
    spark: SparkSession,
    data_dir: str,
    min_batches: int = health.MIN_STREAK_BATCHES,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Find persistent issues: checks that reported issues in at least `min_batches` consecutive batches."""
    return health.issue_streaks(
        *_read_ledger_and_checks(spark, data_dir, days), min_batches
    )


def operational_monitoring_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = AS_OF,
    source_name: str = RAIL_SOURCE,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Combine health, freshness and volume metrics for every batch of a source."""
    return run_view(
        spark,
        data_dir,
        "operational_monitoring_summary",
        days,
        as_of=as_of,
        source_name=source_name,
    )


def feed_daily_scorecard(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Score each feed per day by its share of trusted batches."""
    return monitoring.daily_scorecard(*_read_ledger_and_checks(spark, data_dir, days))


def _register_listing_views(
    spark: SparkSession, data_dir: str, views: Iterable[str], days: Days
) -> DataFrame:
    listings = {
        view_name: run_view(spark, data_dir, view_name, days) for view_name in views
    }
    return union_with_label("view_name", catalog.register_temp_views(listings))


def _read_ledger_and_checks(
    spark: SparkSession, data_dir: str, days: Days
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LEDGER, days), read_table(
        spark, data_dir, CHECKS, days
    )
