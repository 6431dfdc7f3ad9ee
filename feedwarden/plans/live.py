"""Streaming jobs that read the stored tables and update reports incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden.plans.defaults import REFRESH_TIMES
from feedwarden.schemas import CHECKS, LEDGER, TRIPS, VEHICLES
from feedwarden.sources.tables import stream_table
from feedwarden.streaming.freshness import FeedStatusTable
from feedwarden.streaming.health import BatchHealth, union_batch_events
from feedwarden.streaming.predictions import DistinctPredictions, RouteDelayWindows
from feedwarden.streaming.runner import RUN_ONCE, Schedule, stream_to_table
from feedwarden.streaming.sessions import VehicleSessions
from feedwarden.streaming.summaries import DailyRouteDelays, LatestPredictions
from feedwarden.streaming.volume import VolumeWarnings
from feedwarden.workspace import resolve_output_folder


def stream_feed_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Maintain a status table with each feed's last success, failures since then and freshness."""
    status_table = FeedStatusTable(spark, resolve_output_folder(spark, output_dir))
    return stream_to_table(
        stream_table(spark, data_dir, LEDGER), status_table, schedule
    )


def stream_volume_anomaly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Emit volume warnings as batches are logged, and update them when a late-arriving batch changes a baseline."""
    warnings_table = VolumeWarnings(spark, resolve_output_folder(spark, output_dir))
    return stream_to_table(
        stream_table(spark, data_dir, LEDGER), warnings_table, schedule
    )


def stream_batch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Maintain the health status of each batch, whose ledger row and check results may arrive in any order."""
    events_df = union_batch_events(
        stream_table(spark, data_dir, LEDGER), stream_table(spark, data_dir, CHECKS)
    )
    return stream_to_table(
        events_df,
        BatchHealth(spark, resolve_output_folder(spark, output_dir)),
        schedule,
    )


def stream_route_delay_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Aggregate each route's delays in 15-minute windows."""
    windows_table = RouteDelayWindows(spark, resolve_output_folder(spark, output_dir))
    return stream_to_table(
        stream_table(spark, data_dir, TRIPS), windows_table, schedule
    )


def stream_prediction_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Deduplicate stop predictions that are repeated across polls."""
    predictions_table = DistinctPredictions(
        spark, resolve_output_folder(spark, output_dir)
    )
    return stream_to_table(
        stream_table(spark, data_dir, TRIPS), predictions_table, schedule
    )


def stream_vehicle_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Sessionize each vehicle's positions using a 30-minute inactivity gap."""
    sessions_table = VehicleSessions(spark, resolve_output_folder(spark, output_dir))
    return stream_to_table(
        stream_table(spark, data_dir, VEHICLES), sessions_table, schedule
    )


def latest_prediction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
) -> DataFrame:
    """Upsert each day's incoming rows into a table of the latest prediction per trip and stop."""
    predictions_table = LatestPredictions(
        spark, resolve_output_folder(spark, output_dir)
    )
    return stream_to_table(
        stream_table(spark, data_dir, TRIPS), predictions_table, schedule
    )


def route_delay_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = RUN_ONCE,
    refresh_times: Sequence[datetime] = REFRESH_TIMES,
) -> DataFrame:
    """Refresh a daily delay summary per route with rows that arrived before each refresh time, then with the rest."""
    summary_table = DailyRouteDelays(
        spark, resolve_output_folder(spark, output_dir), refresh_times
    )
    return stream_to_table(
        stream_table(spark, data_dir, TRIPS), summary_table, schedule
    )
