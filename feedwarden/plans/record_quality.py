"""Jobs that detect data quality issues in the stored records."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.functions.clock import SECONDS_PER_HOUR
from feedwarden.plans.viewing import run_view
from feedwarden.quality import audit
from feedwarden.quality.quarantine import quarantine
from feedwarden.reports import plausibility, profile, trains, trip_quality
from feedwarden.schemas import LEDGER, RECORD_TABLES, TRAINS, TRIPS, VEHICLES
from feedwarden.sinks.files import export_parquet
from feedwarden.sources.tables import ALL_DAYS, Days, read_table, read_tables
from feedwarden.workspace import resolve_output_folder


def integrity_audit(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count rows that violate primary key, foreign key, NOT NULL or length constraints."""
    return audit.integrity_violations(read_tables(spark, data_dir, days=days))


def ledger_reconciliation(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find batches where the ledger, stored records and check log are inconsistent."""
    return audit.reconcile(read_tables(spark, data_dir, days=days))


def column_profile_drift(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Profile every feed column per day, including the previous day's missing-value rate for comparison."""
    return profile.column_profiles(read_tables(spark, data_dir, RECORD_TABLES, days))


def train_snapshot_detail(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List every train record with a flag for missing coordinates."""
    return run_view(spark, data_dir, "train_snapshot_detail", days)


def missing_coordinate_records(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List train records with a missing latitude or longitude."""
    return run_view(spark, data_dir, "missing_coordinate_records", days)


def duplicate_train_codes(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find duplicate train codes within each batch."""
    return run_view(spark, data_dir, "duplicate_train_codes", days)


def train_position_jumps(
    spark: SparkSession,
    data_dir: str,
    max_speed_kmh: float = trains.MAX_SPEED_KMH,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Find train positions whose implied speed since the previous position exceeds `max_speed_kmh`."""
    return trains.find_position_jumps(
        read_table(spark, data_dir, TRAINS, days), max_speed_kmh
    )


def train_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse train snapshots into periods of unchanged status and write them to `train_status_history.parquet`."""
    periods = trains.status_periods(read_table(spark, data_dir, TRAINS))
    return export_parquet(
        periods,
        f"{resolve_output_folder(spark, output_dir)}/train_status_history.parquet",
    )


def trip_update_detail(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List every stop prediction with flags for a missing trip, route or stop ID."""
    return run_view(spark, data_dir, "trip_update_detail", days)


def missing_trip_records(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """List stop predictions with a missing trip ID."""
    return run_view(spark, data_dir, "missing_trip_records", days)


def duplicate_trip_stop_time(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find duplicate combinations of trip, stop and times within each batch."""
    return run_view(spark, data_dir, "duplicate_trip_stop_time", days)


def dashboard_trip_quality_flags(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count stop predictions with a missing trip, route or stop ID per batch."""
    return run_view(spark, data_dir, "dashboard_trip_quality_flags", days)


def trip_route_conflicts(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find trips assigned to multiple routes, along with each trip's most frequent route."""
    return trip_quality.find_route_conflicts(read_table(spark, data_dir, TRIPS, days))


def frozen_feed_batches(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find trip batches that duplicate their feed's previous batch, which makes a stale feed look fresh."""
    return trip_quality.find_frozen_batches(
        *read_tables(spark, data_dir, [LEDGER, TRIPS], days).values()
    )


def trip_churn_between_polls(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count trips retained, added, removed or temporarily missing between consecutive batches of a feed."""
    return trip_quality.trip_churn(
        *read_tables(spark, data_dir, [LEDGER, TRIPS], days).values()
    )


def implausible_predictions(
    spark: SparkSession,
    data_dir: str,
    wild_seconds: int = SECONDS_PER_HOUR,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """List implausible stop predictions, such as delays of at least `wild_seconds` or timestamps in milliseconds."""
    return plausibility.find_implausible_predictions(
        read_table(spark, data_dir, TRIPS, days), wild_seconds
    )


def id_spelling_variants(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find route and stop IDs that differ from another ID only in case or padding."""
    return plausibility.find_spelling_variants(read_table(spark, data_dir, TRIPS, days))


def vehicle_position_faults(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Count invalid, stale and duplicate positions in each vehicle batch."""
    return plausibility.count_vehicle_faults(
        read_table(spark, data_dir, VEHICLES, days)
    )


def trip_issue_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split stop predictions into clean and quarantine tables and return each row's destination and reasons."""
    validated_df = quarantine(
        read_table(spark, data_dir, TRIPS), resolve_output_folder(spark, output_dir)
    )
    return validated_df.select("trip_update_id", "batch_id", "destination", "reasons")
