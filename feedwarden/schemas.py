"""Schemas for the raw poll tables and the six history tables. All timestamps are timezone-naive UTC."""

from collections.abc import Mapping
from dataclasses import dataclass

RAIL_SOURCE = "rail"
TRANSIT_SOURCE = "transit"

# Composite keys of the entities used in reports.
FEED_KEY = ("source_name", "endpoint_name")
TRAIN_KEY = ("train_code", "train_date")
TRIP_KEY = ("trip_id", "start_date")
VISIT_KEY = (*TRIP_KEY, "stop_sequence", "stop_id")
STOP_TIME_KEY = ("trip_id", "stop_id", "arrival_time_utc", "departure_time_utc")

# IDs are assigned at ingestion and polls can arrive late, so order by time and use the ID only as a tiebreaker.
BATCH_ORDER = ("batch_time", "batch_id")
PREDICTION_ORDER = ("batch_time", "trip_update_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table name and its mapping of column names to SQL types. The first column is the primary key."""

    name: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def folder(self) -> str:
        """The table's path relative to the data directory."""
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def _poll_table(name: str, payload_type: str) -> Table:
    columns = {
        "poll_id": "bigint",
        "endpoint_name": "string",
        "polled_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        "payload": payload_type,
        "fetch_error": "string",
    }
    return Table(name, columns)


def _batch_table(name: str, key: str, fields: Mapping[str, str]) -> Table:
    timestamp_columns = {"batch_time": "timestamp_ntz", "created_at": "timestamp_ntz"}
    return Table(
        name, {key: "bigint", "batch_id": "bigint", **fields, **timestamp_columns}
    )


CHECK_FIELDS = {
    "check_name": "string",
    "issue_count": "int",
    "status": "string",
    "details": "string",
}
TRAIN_FIELDS = {
    "train_status": "string",
    "train_latitude": "decimal(10,6)",
    "train_longitude": "decimal(10,6)",
    "train_code": "string",
    "train_date": "string",
    "public_message": "string",
    "direction": "string",
}
_ENTITY_FIELDS = {
    "entity_id": "string",
    "trip_id": "string",
    "route_id": "string",
    "start_time": "string",
    "start_date": "string",
    "schedule_relationship": "string",
    "vehicle_id": "string",
}
PREDICTED_FIELDS = {
    "arrival_delay_seconds": "int",
    "arrival_time_utc": "bigint",
    "departure_delay_seconds": "int",
    "departure_time_utc": "bigint",
}
TRIP_FIELDS = {
    **_ENTITY_FIELDS,
    "stop_sequence": "int",
    "stop_id": "string",
    **PREDICTED_FIELDS,
}
VEHICLE_FIELDS = {
    **_ENTITY_FIELDS,
    "vehicle_label": "string",
    "latitude": "decimal(10,6)",
    "longitude": "decimal(10,6)",
    "bearing": "decimal(10,2)",
    "speed": "decimal(10,2)",
    "timestamp_utc": "bigint",
    "current_stop_sequence": "int",
    "stop_id": "string",
    "current_status": "string",
    "congestion_level": "string",
    "occupancy_status": "string",
}
ALERT_FIELDS = {
    "entity_id": "string",
    "cause": "string",
    "effect": "string",
    "active_start_utc": "bigint",
    "active_end_utc": "bigint",
    "route_id": "string",
    "stop_id": "string",
    "trip_id": "string",
    "header_text": "string",
    "description_text": "string",
    "url": "string",
}

RAIL_POLLS = _poll_table("rail_polls", "string")
TRIP_POLLS = _poll_table("trip_polls", "binary")
VEHICLE_POLLS = _poll_table("vehicle_polls", "binary")
ALERT_POLLS = _poll_table("alert_polls", "binary")

# A collector's landing directory (one row per file), and the raw archive of a legacy system.
LANDING_FILES = Table(
    "landing_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "payload": "binary",
    },
)
ARCHIVED_POLLS = Table(
    "archived_polls",
    {
        "poll_id": "bigint",
        "feed_kind": "string",
        "endpoint_name": "string",
        "batch_time": "timestamp_ntz",
        "payload": "binary",
    },
)

LEDGER = Table(
    "ingestion_batches",
    {
        "batch_id": "bigint",
        "source_name": "string",
        "endpoint_name": "string",
        "batch_time": "timestamp_ntz",
        "raw_file_path": "string",
        "processed_file_path": "string",
        "record_count": "int",
        "status": "string",
        "error_message": "string",
        "created_at": "timestamp_ntz",
    },
)
CHECKS = _batch_table(
    "quality_checks", "check_id", {"source_name": "string", **CHECK_FIELDS}
)
TRAINS = _batch_table("train_snapshots", "snapshot_id", TRAIN_FIELDS)
TRIPS = _batch_table("trip_updates", "trip_update_id", TRIP_FIELDS)
VEHICLES = _batch_table("vehicle_positions", "vehicle_position_id", VEHICLE_FIELDS)
ALERTS = _batch_table("service_alerts", "service_alert_id", ALERT_FIELDS)

RECORD_TABLES = (TRAINS, TRIPS, VEHICLES, ALERTS)
STORED_TABLES = (LEDGER, CHECKS, *RECORD_TABLES)
