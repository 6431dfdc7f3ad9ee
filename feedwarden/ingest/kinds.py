"""Definitions of the supported feed kinds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwarden.feeds.rail import read_trains
from feedwarden.feeds.transit import (
    read_service_alerts,
    read_stop_predictions,
    read_vehicle_positions,
)
from feedwarden.quality.checks import RAIL_CHECKS, TRIP_CHECKS, Check
from feedwarden.schemas import (
    ALERT_POLLS,
    ALERTS,
    RAIL_POLLS,
    RAIL_SOURCE,
    TRAINS,
    TRANSIT_SOURCE,
    TRIP_POLLS,
    TRIPS,
    VEHICLE_POLLS,
    VEHICLES,
    Table,
)
from feedwarden.sources.gtfs_realtime import decode_gtfs_realtime
from feedwarden.sources.xml_records import decode_xml


@dataclass(frozen=True)
class FeedKind:
    """The tables, decoders and quality checks for one kind of feed.

    Both functions replace a poll's `payload` column: `parse` decodes only enough to tell whether the payload is
    readable, and `read_records` produces a `records` column that matches the schema of `record_table`.
    """

    name: str
    source_name: str
    poll_table: Table
    record_table: Table
    parse: Callable[[DataFrame], DataFrame]
    read_records: Callable[[DataFrame], DataFrame]
    checks: Sequence[Check] = ()


RAIL = FeedKind(
    "rail", RAIL_SOURCE, RAIL_POLLS, TRAINS, decode_xml, read_trains, RAIL_CHECKS
)
TRIP = FeedKind(
    "trip",
    TRANSIT_SOURCE,
    TRIP_POLLS,
    TRIPS,
    decode_gtfs_realtime,
    read_stop_predictions,
    TRIP_CHECKS,
)
VEHICLE = FeedKind(
    "vehicle",
    TRANSIT_SOURCE,
    VEHICLE_POLLS,
    VEHICLES,
    decode_gtfs_realtime,
    read_vehicle_positions,
)
ALERT = FeedKind(
    "alert",
    TRANSIT_SOURCE,
    ALERT_POLLS,
    ALERTS,
    decode_gtfs_realtime,
    read_service_alerts,
)

# A kind's position determines which ids it allocates, so append new kinds at the end.
FEED_KINDS = (RAIL, TRIP, VEHICLE, ALERT)
CHECKED_KINDS = (RAIL, TRIP)
