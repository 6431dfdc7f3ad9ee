"""Reports on the stored train snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.feeds.rail import COORDINATE_COLUMNS, parse_train_state
from feedwarden.functions.clock import minutes_between_sql
from feedwarden.functions.geo import haversine_km, is_valid_position
from feedwarden.functions.text import is_blank
from feedwarden.operators.groups import last_per_group
from feedwarden.operators.sequences import runs, with_previous
from feedwarden.schemas import TRAIN_KEY

MAX_SPEED_KMH = 250
LATE_MINUTES = 5

# Matches the first line of a running train's message: code, origin, destination and delay. The atomic groups prevent
# catastrophic backtracking on long lines that do not match.
_PROGRESS_PATTERN = r"(?s)\A(?>.+?: )(?>(.+?) to )(.+), (-?[0-9]{1,6}) min behind\z"

_LISTING_COLUMNS_SQL = """
    snapshot_id, batch_id, train_code, train_status, train_latitude, train_longitude, train_date, direction,
    public_message, batch_time
"""
# Zero and out-of-range values count as present.
_MISSING_COORDINATE_SQL = "train_latitude IS NULL OR train_longitude IS NULL"

VIEWS = {
    "train_snapshot_detail": f"""
        SELECT {_LISTING_COLUMNS_SQL}, created_at, int({_MISSING_COORDINATE_SQL}) AS missing_coordinate_flag FROM $train_snapshots
    """,
    "missing_coordinate_records": f"SELECT {_LISTING_COLUMNS_SQL} FROM $train_snapshots WHERE {_MISSING_COORDINATE_SQL}",
    # Unlike the loader's duplicate check, this view ignores null train codes.
    "duplicate_train_codes": """
        SELECT batch_id, train_code, count(train_code) AS duplicate_count
        FROM $train_snapshots
        GROUP BY ALL
        HAVING duplicate_count > 1
    """,
}


def summarize_punctuality(trains: DataFrame) -> DataFrame:
    """Summarize the latest delays parsed from the messages of running and ended trains, per origin and destination."""
    first_line = F.substring_index("public_message", "\n", 1)
    parsed = trains.withColumns(
        {"line": first_line, "state": parse_train_state(F.col("train_status"))}
    )
    departed_trains = parsed.filter(
        F.col("state").isin("R", "T")
        & ~is_blank("train_code")
        & F.col("line").rlike(_PROGRESS_PATTERN)
    )
    latest_snapshots = last_per_group(
        departed_trains, TRAIN_KEY, ["batch_time", "snapshot_id"], ["line", "state"]
    )
    origin, destination, delay = (
        F.regexp_extract("line", _PROGRESS_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        latest_snapshots.withColumn("delay", delay.cast("int"))
        .groupBy(origin.alias("origin"), destination.alias("destination"))
        .agg(
            F.count("*").alias("trains"),
            F.count_if(F.col("state") == "T").alias("ended_trains"),
            F.count_if(F.col("delay") > LATE_MINUTES).alias("trains_over_5_mins_late"),
            F.avg("delay").alias("avg_delay_minutes"),
            F.max("delay").alias("max_delay_minutes"),
        )
    )


def find_position_jumps(
    trains: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find snapshots whose implied speed from the train's previous position exceeds `max_speed_kmh`."""
    latitude, longitude = (F.col(name) for name in COORDINATE_COLUMNS)
    valid_positions = trains.filter(is_valid_position(latitude, longitude)).withColumn(
        "position", F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )
    snapshots = _deduplicate_snapshots(valid_positions, "position")
    # A train has at most one snapshot per second, so slicing by day bounds the window partition size.
    day = F.to_date("batch_time")
    movements = with_previous(
        snapshots,
        TRAIN_KEY,
        ["batch_time"],
        "snapshot_id",
        "batch_time",
        "position",
        slices=day,
    )
    distance = haversine_km(F.col("previous.position"), F.col("position"))
    return movements.select(
        "snapshot_id",
        F.col("previous.snapshot_id").alias("previous_snapshot_id"),
        *TRAIN_KEY,
        "batch_time",
        distance.alias("distance_km"),
        (
            distance
            * 60
            / F.expr(minutes_between_sql("previous.batch_time", "batch_time"))
        ).alias("speed_kmh"),
    ).filter(F.col("speed_kmh") > max_speed_kmh)


def status_periods(trains: DataFrame) -> DataFrame:
    """Return each train's state history (SCD Type 2), with one row per period of unchanged state.

    `valid_to` is the start of the next period, or null for the last one.
    """
    states = trains.withColumn(
        "train_state",
        F.coalesce(parse_train_state(F.col("train_status")), F.lit("unknown")),
    )
    return runs(
        _deduplicate_snapshots(states, "train_state"),
        TRAIN_KEY,
        ["batch_time"],
        "train_state",
    ).select(
        *TRAIN_KEY,
        F.col("first.batch_time").alias("valid_from"),
        "train_state",
        F.col("last.batch_time").alias("last_seen"),
        F.col("next.batch_time").alias("valid_to"),
        F.col("length").alias("sightings"),
    )


def _is_missing_coordinate() -> Column:
    latitude, longitude = COORDINATE_COLUMNS
    return F.isnull(latitude) | F.isnull(longitude)


def _deduplicate_snapshots(trains: DataFrame, column: str) -> DataFrame:
    """Keep the last stored snapshot per train and batch time, dropping rows with a blank train code."""
    return last_per_group(
        trains.filter(~is_blank("train_code")),
        [*TRAIN_KEY, "batch_time"],
        ["snapshot_id"],
        [column],
    )
