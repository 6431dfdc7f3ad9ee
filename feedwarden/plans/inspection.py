"""Jobs that decode, validate and inspect raw polls without loading them."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.feeds import inspection
from feedwarden.feeds.records import explode_records
from feedwarden.ingest import dry_runs, logs
from feedwarden.ingest.kinds import ALERT, CHECKED_KINDS, RAIL, TRIP, VEHICLE, FeedKind
from feedwarden.operators.groups import union_with_label
from feedwarden.schemas import (
    ALERT_FIELDS,
    RAIL_POLLS,
    TRIP_POLLS,
    VEHICLE_FIELDS,
    VEHICLE_POLLS,
)
from feedwarden.sinks.archive import with_payload_digest
from feedwarden.sources.landing import read_folder, extract_snapshots
from feedwarden.sources.polls import deduplicate_polls
from feedwarden.sources.tables import read_table
from feedwarden.workspace import resolve_output_folder


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the poll files in a landing folder with their size, digest, and the feed and time parsed from their names."""
    return with_payload_digest(extract_snapshots(read_folder(spark, data_dir)))


def vehicle_positions_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vehicle polls into one typed row per reported position."""
    return _decode_records(spark, data_dir, VEHICLE).select(
        "poll_id", "record_no", *VEHICLE_FIELDS, "batch_time"
    )


def service_alerts_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the alert polls into one row per alert, active period and affected route, stop or trip."""
    index_cols = ("alert_no", "period_no", "target_no")
    return _decode_records(spark, data_dir, ALERT).select(
        "poll_id", *index_cols, *ALERT_FIELDS, "batch_time"
    )


def feed_header_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header timestamp, age at poll time and entity count of each GTFS Realtime response."""
    polls_by_kind = {
        kind.name: read_table(spark, data_dir, kind.poll_table)
        for kind in (TRIP, VEHICLE, ALERT)
    }
    return union_with_label(
        "feed_kind",
        {name: inspection.summarize_headers(df) for name, df in polls_by_kind.items()},
    )


def snapshot_preview(
    spark: SparkSession, data_dir: str, records: int = inspection.PREVIEW_RECORDS
) -> DataFrame:
    """Show the first records of every vehicle and train poll."""
    previews = {
        VEHICLE.name: inspection.preview_vehicles(
            read_table(spark, data_dir, VEHICLE_POLLS), records
        ),
        RAIL.name: inspection.preview_trains(
            read_table(spark, data_dir, RAIL_POLLS), records
        ),
    }
    return union_with_label("feed_kind", previews)


def rail_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the polls in which a train feed started or stopped sending a field."""
    return inspection.detect_schema_drift(read_table(spark, data_dir, RAIL_POLLS))


def rail_validation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the train polls, including for dropped fields, and write the payloads, records and results to files."""
    return dry_runs.validate_train_polls(
        read_table(spark, data_dir, RAIL_POLLS),
        resolve_output_folder(spark, output_dir),
    )


def rail_raw_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the train polls as CSV using their original tag names. Return one row per exported value."""
    return dry_runs.export_raw_trains(
        read_table(spark, data_dir, RAIL_POLLS),
        resolve_output_folder(spark, output_dir),
    )


def rail_quality_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the loader's data quality checks for every train poll: empty response, codes, coordinates and status."""
    return logs.log_checks(
        spark,
        RAIL,
        read_table(spark, data_dir, RAIL_POLLS),
        resolve_output_folder(spark, output_dir),
    )


def trip_quality_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the loader's data quality checks for every trip poll: empty feed, missing ids and duplicate stop times."""
    return logs.log_checks(
        spark,
        TRIP,
        read_table(spark, data_dir, TRIP_POLLS),
        resolve_output_folder(spark, output_dir),
    )


def failed_batch_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each train or trip poll that could not be fetched or parsed as a failed batch, with the reason."""
    polls_by_kind = {
        kind: read_table(spark, data_dir, kind.poll_table) for kind in CHECKED_KINDS
    }
    return logs.log_failures(
        spark, polls_by_kind, resolve_output_folder(spark, output_dir)
    )


def _decode_records(spark: SparkSession, data_dir: str, kind: FeedKind) -> DataFrame:
    polls_df = deduplicate_polls(read_table(spark, data_dir, kind.poll_table))
    return explode_records(kind.read_records(polls_df), "poll_id", "batch_time")
