"""Jobs that analyze stop predictions to find where and when services run late."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.viewing import run_view
from feedwarden.reports import (
    cross_feed,
    delays,
    estimates,
    network,
    punctuality,
    trains,
)
from feedwarden.schemas import ALERTS, LEDGER, TRAINS, TRIPS, VEHICLES
from feedwarden.sources.tables import ALL_DAYS, Days, read_table, read_tables


def delay_by_route(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Summarize predicted arrival and departure delays per route."""
    return run_view(spark, data_dir, "delay_by_route", days)


def delay_by_stop(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Summarize predicted arrival and departure delays per stop."""
    return run_view(spark, data_dir, "delay_by_stop", days)


def dashboard_route_delay_rank(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = delays.MIN_DASHBOARD_ROWS,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Return rounded delay metrics for routes with at least `min_rows` predictions, for the dashboard to rank."""
    return run_view(
        spark, data_dir, "dashboard_route_delay_rank", days, min_rows=min_rows
    )


def dashboard_stop_delay_rank(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = delays.MIN_DASHBOARD_ROWS,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Return rounded delay metrics for stops with at least `min_rows` predictions, for the dashboard to rank."""
    return run_view(
        spark, data_dir, "dashboard_stop_delay_rank", days, min_rows=min_rows
    )


def train_punctuality(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Parse delays from train messages and summarize them by origin and destination."""
    return trains.summarize_punctuality(read_table(spark, data_dir, TRAINS, days))


def delay_rollup(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Aggregate arrival delay metrics by route, day and hour, including all subtotals."""
    return delays.delay_cube(read_table(spark, data_dir, TRIPS, days))


def worst_routes_daily(
    spark: SparkSession,
    data_dir: str,
    top: int = punctuality.WORST_ROUTES,
    days: Days = ALL_DAYS,
) -> DataFrame:
    """Rank the least punctual routes of each service day, counting every stop of a trip once."""
    return punctuality.worst_routes(read_table(spark, data_dir, TRIPS, days), top)


def prediction_error_by_horizon(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Measure the error of earlier predictions against the final prediction, by route and lead time."""
    return punctuality.prediction_errors(read_table(spark, data_dir, TRIPS, days))


def segment_delay_gain(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Measure the change in delay between consecutive stops."""
    return punctuality.segment_delay_changes(read_table(spark, data_dir, TRIPS, days))


def stop_headways(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Compute headways per route and stop to detect bunching and long waits."""
    return punctuality.headways(read_table(spark, data_dir, TRIPS, days))


def alert_delay_impact(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Compare each route's delays with and without an active service alert."""
    return cross_feed.alert_impact(
        read_table(spark, data_dir, ALERTS, days),
        read_table(spark, data_dir, TRIPS, days),
    )


def vehicle_trip_match(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Join each vehicle position to the latest predicted delay for its trip, flagging unmatched positions."""
    return cross_feed.match_vehicles(
        *read_tables(spark, data_dir, [VEHICLES, TRIPS], days).values()
    )


def approx_route_delay_percentiles(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per route."""
    return estimates.delay_percentiles(read_table(spark, data_dir, TRIPS, days))


def approx_daily_coverage(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Estimate distinct trip, route, stop and vehicle counts per day and trailing week."""
    return estimates.daily_coverage(read_table(spark, data_dir, TRIPS, days))


def approx_frequent_late_stops(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find stops that account for at least 1% of their feed's late arrivals, using approximate counts."""
    return estimates.frequent_late_stops(
        *read_tables(spark, data_dir, [LEDGER, TRIPS], days).values()
    )


def stop_network_components(
    spark: SparkSession, data_dir: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Find the connected components of the stop graph formed by the reported trips."""
    return network.stop_components(read_table(spark, data_dir, TRIPS, days))


def hub_travel_times(
    spark: SparkSession, data_dir: str, hub_stop_id: str = "HUB1", days: Days = ALL_DAYS
) -> DataFrame:
    """Compute the shortest in-vehicle travel time from a hub to every reachable stop."""
    return network.travel_times(read_table(spark, data_dir, TRIPS, days), hub_stop_id)
