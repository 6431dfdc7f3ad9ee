"""Plausibility checks for values that pass the loader's completeness checks but are invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.arrays import names_where, struct_of
from feedwarden.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_seconds,
)
from feedwarden.functions.geo import is_valid_position
from feedwarden.functions.text import is_blank, strip_whitespace
from feedwarden.operators.groups import with_group_aggregates
from feedwarden.reports.delays import ALL_EVENTS
from feedwarden.reports.freshness import FRESH_MINUTES
from feedwarden.schemas import PREDICTED_FIELDS


def find_implausible_predictions(
    trips: DataFrame, wild_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return one row per prediction and `problem`: outlier delay, time far from the poll, or departure before arrival.

    A delay is an outlier if it is at least `wild_seconds` early or late.
    """
    conditions = {}
    for event in ALL_EVENTS:
        delay = F.col(f"{event}_delay_seconds")
        time = F.col(f"{event}_time_utc")
        conditions[f"wild_{event}_delay"] = (delay <= -wild_seconds) | (
            delay >= wild_seconds
        )
        conditions[f"wild_{event}_time"] = (time != 0) & ~_is_near_poll_time(
            time, SECONDS_PER_DAY
        )
    departure = F.col("departure_time_utc")
    conditions["departs_before_arrival"] = (departure > 0) & (
        departure < F.col("arrival_time_utc")
    )
    problem = F.explode(names_where(conditions)).alias("problem")
    return trips.select("trip_update_id", problem, "batch_id", *PREDICTED_FIELDS)


def count_vehicle_faults(vehicles: DataFrame) -> DataFrame:
    """Count invalid positions, stale positions and duplicate vehicles per batch."""
    has_valid_position = is_valid_position(F.col("latitude"), F.col("longitude"))
    is_fresh = _is_near_poll_time(F.col("timestamp_utc"), 60 * FRESH_MINUTES)
    counts = {
        "positions": F.count("*"),
        "unusable_positions": F.count("*") - F.count_if(has_valid_position),
        "stale_fixes": F.count("*") - F.count_if(is_fresh),
    }
    is_duplicate = ~is_blank("vehicle_id") & (F.col("positions") > 1)
    return (
        vehicles.groupBy("batch_id", "vehicle_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("batch_id")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count_if(is_duplicate).alias("repeated_vehicles"),
        )
    )


def find_spelling_variants(trips: DataFrame) -> DataFrame:
    """Find route and stop IDs that differ from the most common spelling only in case or surrounding whitespace.

    These variants split one route's or stop's metrics across several keys.
    """
    id_structs = (
        struct_of({"id_kind": F.lit(kind), "spelling": F.col(f"{kind}_id")})
        for kind in ("route", "stop")
    )
    spellings = (
        trips.select(F.inline(F.array(*id_structs)))
        .filter(~is_blank("spelling"))
        .groupBy("spelling", "id_kind")
        .agg(F.count("*").alias("spelling_rows"))
        .withColumn("normalised", F.upper(strip_whitespace("spelling")))
    )
    most_common = F.min(F.struct(-F.col("spelling_rows"), "spelling")).spelling.alias(
        "usual_spelling"
    )
    with_canonical = with_group_aggregates(
        spellings, ["normalised", "id_kind"], most_common
    )
    variants = with_canonical.filter(F.col("spelling") != F.col("usual_spelling"))
    return variants.select("id_kind", "spelling", "spelling_rows", "usual_spelling")


def _is_near_poll_time(epoch_seconds: Column, tolerance_seconds: int) -> Column:
    poll_time = to_epoch_seconds("batch_time")
    return epoch_seconds.between(
        poll_time - tolerance_seconds, poll_time + tolerance_seconds
    )
