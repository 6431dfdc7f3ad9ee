"""Data quality reports on stored stop predictions: per row, per batch, and across consecutive batches."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.clock import EPOCH, timestamp_lit, seconds_between
from feedwarden.functions.numbers import rounded_ratio_sql
from feedwarden.functions.text import is_blank, all_non_blank, is_blank_sql
from feedwarden.operators.groups import null_safe_join
from feedwarden.operators.sequences import with_bounded_window, with_run_start
from feedwarden.quality.checks import REQUIRED_TRIP_IDS
from feedwarden.schemas import (
    BATCH_ORDER,
    FEED_KEY,
    STOP_TIME_KEY,
    TRIP_KEY,
    TRIP_FIELDS,
)

_TRIP_COLUMNS_SQL = (
    "trip_update_id, batch_id, entity_id, trip_id, route_id, start_time, start_date"
)
_STOP_COLUMNS_SQL = (
    "vehicle_id, stop_sequence, stop_id, arrival_delay_seconds, departure_delay_seconds"
)

VIEWS = {
    "trip_update_detail": f"""
        SELECT {_TRIP_COLUMNS_SQL}, schedule_relationship, {_STOP_COLUMNS_SQL}, arrival_time_utc, departure_time_utc, batch_time, created_at,
            {", ".join(f"int({is_blank_sql(name)}) AS missing_{name}_flag" for name in REQUIRED_TRIP_IDS)}
        FROM $trip_updates
    """,
    "missing_trip_records": f"SELECT {_TRIP_COLUMNS_SQL}, {_STOP_COLUMNS_SQL}, batch_time FROM $trip_updates WHERE {is_blank_sql('trip_id')}",
    "duplicate_trip_stop_time": f"""
        SELECT batch_id, {", ".join(STOP_TIME_KEY)}, count(*) AS duplicate_count
        FROM $trip_updates
        GROUP BY ALL
        HAVING duplicate_count > 1
    """,
    "dashboard_trip_quality_flags": f"""
        SELECT batch_id, count(*) AS total_trip_update_rows,
            {", ".join(f"count_if({is_blank_sql(name)}) AS missing_{name}_rows" for name in REQUIRED_TRIP_IDS)},
            {rounded_ratio_sql("100 * missing_trip_id_rows", "total_trip_update_rows")} AS missing_trip_id_percent
        FROM $trip_updates
        GROUP BY batch_id
    """,
}


def find_route_conflicts(trips: DataFrame) -> DataFrame:
    """Return one row per trip and route for trips reported with more than one route.

    The main route is the one that appears in the most batches, with ties broken by the latest `last_seen`.
    """
    trip_routes = (
        trips.filter(all_non_blank("trip_id", "route_id"))
        .groupBy(*TRIP_KEY, "route_id")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    sort_key = F.struct(
        -F.col("batches"),
        timestamp_lit(EPOCH) - F.col("last_seen"),
        "route_id",
        "first_seen",
    )
    conflicts = (
        trip_routes.groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("routes"),
            F.min(sort_key).route_id.alias("main_route_id"),
        )
        .filter(F.col("routes") > 1)
    )
    is_main = (F.col("route_id") == F.col("main_route_id")).alias("is_main")
    return null_safe_join(trip_routes, conflicts, TRIP_KEY).select(
        *trip_routes.columns, is_main
    )


def find_frozen_batches(ledger: DataFrame, trips: DataFrame) -> DataFrame:
    """Find batches with the same rows as their feed's previous batch, and how long the content has been unchanged.

    Batches are compared by a fingerprint of their row count and two sums of 64-bit row hashes. It is independent of
    row order, accounts for duplicate rows, and reduces each batch to one row before the first shuffle.
    """
    # xxhash64 skips nulls, so include a null flag for each field in the hash.
    hash_inputs = [*TRIP_FIELDS, *(F.isnull(field) for field in TRIP_FIELDS)]
    checksums = {
        seed: F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(19,0)"))
        for seed in ("first_sum", "second_sum")
    }
    fingerprints = trips.groupBy("batch_id").agg(
        struct_of({"stored_rows": F.count("*"), **checksums}).alias("content")
    )
    feed_fingerprints = ledger.select(*FEED_KEY, *BATCH_ORDER).join(
        fingerprints, "batch_id"
    )
    batches = with_run_start(feed_fingerprints, FEED_KEY, BATCH_ORDER, "content")
    return batches.filter(F.col("batch_id") != F.col("run_start.batch_id")).select(
        "batch_id",
        *FEED_KEY,
        "batch_time",
        "content.stored_rows",
        F.col("run_start.batch_id").alias("first_batch_id"),
        seconds_between("run_start.batch_time", "batch_time").alias("frozen_seconds"),
    )


def trip_churn(ledger: DataFrame, trips: DataFrame) -> DataFrame:
    """Count trips retained, added and removed since the previous batch, and removed trips that return in the next."""
    # Collapse blank trip IDs into one null trip, so a batch with only blank IDs still appears in the batch sequence.
    batch_trips = trips.select(
        "batch_id", F.when(~is_blank("trip_id"), F.struct(*TRIP_KEY)).alias("trip")
    ).distinct()
    trip_counts = batch_trips.groupBy("batch_id").agg(F.count("trip").alias("trips"))
    batches = with_bounded_window(
        ledger.select(*FEED_KEY, *BATCH_ORDER).join(trip_counts, "batch_id"),
        FEED_KEY,
        BATCH_ORDER,
        _adjacent_batch_ids,
    )

    # Fan each trip out to its own, next and previous batch, so the comparison uses a groupBy instead of self-joins.
    roles = {"now": "batch_id", "before": "next_batch_id", "after": "previous_batch_id"}
    role_structs = F.array(
        *(
            struct_of({"batch_id": F.col(id_column), "role": F.lit(role)})
            for role, id_column in roles.items()
        )
    )
    in_current, in_previous, in_next = (F.col(role) for role in roles)
    churn_counts = (
        batch_trips.join(batches, "batch_id")
        .select("trip", F.inline(role_structs))
        .groupBy("batch_id", "trip")
        .agg(
            *(
                F.bool_or(F.isnotnull("trip") & (F.col("role") == role)).alias(role)
                for role in roles
            )
        )
        .groupBy("batch_id")
        .agg(
            F.count_if(in_previous & in_current).alias("kept_trips"),
            F.count_if(in_previous & ~in_current).alias("gone_trips"),
            F.count_if(in_previous & ~in_current & in_next).alias("returning_trips"),
        )
    )
    batch_churn = batches.filter(F.col("previous_batch_id").isNotNull()).join(
        churn_counts, "batch_id"
    )
    return batch_churn.select(
        "batch_id",
        *FEED_KEY,
        "batch_time",
        "previous_batch_id",
        "kept_trips",
        (F.col("trips") - F.col("kept_trips")).alias("new_trips"),
        "gone_trips",
        "returning_trips",
    )


def _adjacent_batch_ids(feed_order: WindowSpec) -> dict[str, Column]:
    return {
        "previous_batch_id": F.lag("batch_id").over(feed_order),
        "next_batch_id": F.lead("batch_id").over(feed_order),
    }
