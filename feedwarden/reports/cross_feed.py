"""Reports that combine the trip feed with the vehicle and alert feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.clock import (
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    seconds_between,
    time_bucket,
)
from feedwarden.functions.text import is_blank
from feedwarden.operators.asof import asof_join
from feedwarden.operators.groups import null_safe_join, union_by_name
from feedwarden.reports import delays
from feedwarden.schemas import TRIP_KEY

MAX_PREDICTION_AGE_SECONDS = 600


def match_vehicles(
    vehicles: DataFrame,
    trips: DataFrame,
    max_age_seconds: int = MAX_PREDICTION_AGE_SECONDS,
) -> DataFrame:
    """As-of join each vehicle position to its trip's latest predicted next stop and delay, within `max_age_seconds`."""
    first_stop_update = F.min(
        F.struct(
            "trip_update_id",
            F.col("stop_id").alias("next_stop_id"),
            "arrival_delay_seconds",
        )
    )
    next_stops = (
        trips.filter(~is_blank("trip_id"))
        .groupBy(*TRIP_KEY, "batch_time")
        .agg(first_stop_update.alias("stop"))
        .select(*TRIP_KEY, "batch_time", "stop.*")
    )
    status = (
        F.when(is_blank("trip_id"), "no_trip_id")
        .when(F.isnull("match"), "unmatched")
        .otherwise("matched")
    )
    return asof_join(
        vehicles, next_stops, TRIP_KEY, "batch_time", max_age_seconds
    ).select(
        "vehicle_position_id",
        "trip_id",
        "batch_time",
        status.alias("match_status"),
        "match.trip_update_id",
        "match.next_stop_id",
        "match.arrival_delay_seconds",
        seconds_between("match.batch_time", "batch_time").alias("age_seconds"),
    )


def alert_periods(alerts: DataFrame) -> DataFrame:
    """Return the half-open intervals [`start`, `end`) during which an alert is active for a route.

    A missing start or end defaults to the time of the first or last poll that contained the alert.
    """
    observed_ranges = alerts.groupBy("entity_id").agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last")
    )
    route_alerts = alerts.filter(~is_blank("route_id")).select(
        "entity_id", "route_id", "active_start_utc", "active_end_utc"
    )
    return null_safe_join(
        route_alerts.distinct(), observed_ranges, ["entity_id"]
    ).select(
        "route_id",
        F.coalesce(from_epoch_seconds("active_start_utc"), "first").alias("start"),
        F.coalesce(from_epoch_seconds("active_end_utc"), "last").alias("end"),
    )


def alert_impact(alerts: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute arrival delay metrics with and without an active alert, for routes that have at least one alert.

    Uses a sweep line instead of a range join. Predictions and alert boundaries are unioned into one timeline per
    route, where a running sum of starts (+1) and ends (-1) gives the number of active alerts. The sum is computed
    within each hour first and then across hours.
    """
    boundary_events = F.array(
        struct_of({"batch_time": F.col("start"), "opened": F.lit(1)}),
        struct_of({"batch_time": F.greatest("start", "end"), "opened": F.lit(-1)}),
    )
    net_opened = F.sum("opened")
    group_keys = ("route_id", "batch_time")
    alert_deltas = (
        alert_periods(alerts)
        .select("route_id", F.inline(boundary_events))
        .groupBy(*group_keys)
        .agg(net_opened.alias("opened"))
    )
    prediction_totals = (
        trips.filter(~is_blank("route_id"))
        .groupBy(*group_keys)
        .agg(*delays.total_aggregates(delays.ARRIVAL_EVENTS))
    )

    hour_window = Window.partitionBy("route_id", "hour").orderBy("batch_time")
    hourly_totals = (
        union_by_name([alert_deltas, prediction_totals])
        .withColumn("hour", time_bucket("batch_time", SECONDS_PER_HOUR))
        .withColumn(
            "opened_in_hour", F.coalesce(net_opened.over(hour_window), F.lit(0))
        )
        .groupBy("route_id", "hour", "opened_in_hour")
        .agg(
            net_opened.alias("opened"),
            *delays.merge_total_aggregates(delays.ARRIVAL_EVENTS)
        )
    )

    route_window = Window.partitionBy("route_id").orderBy("hour")
    active_at_hour_start = F.coalesce(
        net_opened.over(route_window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    boundary_count = F.count("opened").over(
        route_window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        hourly_totals.withColumns(
            {
                "under_alert": active_at_hour_start + F.col("opened_in_hour") > 0,
                "was_named": boundary_count > 0,
            }
        )
        .filter(F.col("was_named") & (F.col("stop_update_count") > 0))
        .groupBy("route_id", "under_alert")
        .agg(*delays.merge_total_aggregates(delays.ARRIVAL_EVENTS))
        .selectExpr(
            "route_id", "under_alert", *delays.delay_metrics_sql(delays.ARRIVAL_EVENTS)
        )
        .drop("max_arrival_delay_seconds")
    )
