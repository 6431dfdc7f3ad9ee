"""Graph analysis of the stop network inferred from trip updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.arrays import struct_of
from feedwarden.functions.text import is_blank, all_non_blank
from feedwarden.operators.graph import connected_components, shortest_paths
from feedwarden.operators.groups import (
    consecutive_pairs,
    value_summary,
    with_group_aggregates,
)
from feedwarden.workspace import materialise

MAX_LINK_SECONDS = 3600

# `entity_id` identifies a trip only within its batch.
_TRIP_REPORT_KEY = ("batch_id", "entity_id")
_STOP_SEQUENCE_KEY = (*_TRIP_REPORT_KEY, "stop_sequence")


def stop_components(trips: DataFrame) -> DataFrame:
    """Return each stop with the ID (smallest stop ID) and size of its connected component."""
    stops = trips.filter(~is_blank("stop_id")).select("stop_id").distinct()
    components = connected_components(_adjacent_stop_edges(trips)).withColumnRenamed(
        "node", "stop_id"
    )
    labelled_stops = stops.join(components, "stop_id", "left").withColumn(
        "component", F.coalesce("component", "stop_id")
    )
    aggregates = (
        F.min("stop_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return with_group_aggregates(labelled_stops, ["component"], *aggregates).drop(
        "component"
    )


def travel_times(trips: DataFrame, origin_stop_id: str) -> DataFrame:
    """Return the shortest travel time, excluding waiting, from the origin to every reachable stop."""
    return shortest_paths(running_times(trips), origin_stop_id).toDF(
        "stop_id", "travel_seconds", "hops"
    )


def running_times(trips: DataFrame) -> DataFrame:
    """Return `source` to `target` edges between consecutive stops, with the median predicted seconds as `length`."""
    arrival = F.col("arrival_time_utc")
    departure = F.col("departure_time_utc")
    stop_times = (
        _filter_sequenced_stops(trips)
        .withColumn("time", F.when(arrival > 0, arrival).otherwise(departure))
        .filter("time > 0")
    )
    prediction = F.struct("trip_update_id", "stop_id", "time")
    durations = consecutive_pairs(
        stop_times, _TRIP_REPORT_KEY, "stop_sequence", prediction
    ).select(
        *_edge_endpoints(),
        (F.col("following.time") - F.col("here.time")).alias("seconds")
    )
    valid_durations = durations.filter(F.col("seconds").between(1, MAX_LINK_SECONDS))
    medians = value_summary(valid_durations, ["source", "target"], "seconds")
    return medians.select("source", "target", F.col("lower_middle").alias("length"))


def _filter_sequenced_stops(trips: DataFrame) -> DataFrame:
    return trips.filter(
        (F.col("stop_sequence") > 0) & all_non_blank("entity_id", "stop_id")
    )


def _edge_endpoints() -> tuple[Column, Column]:
    return F.col("here.stop_id").alias("source"), F.col("following.stop_id").alias(
        "target"
    )


def _adjacent_stop_edges(trips: DataFrame) -> DataFrame:
    """Return edges that connect all stops at consecutive `stop_sequence` positions of a trip.

    A malformed trip update can list several stops at one position. To avoid a cross product, the smallest stop ID
    represents each position, and the remaining stops are connected to it afterwards.
    """

    def representative_stop(stop_id: Column) -> Column:
        min_stop_id = F.min(stop_id)
        return F.when(
            min_stop_id.isNotNull(),
            struct_of(
                {"stop_id": min_stop_id, "shared": min_stop_id != F.max(stop_id)}
            ),
        )

    sequenced_stops = _filter_sequenced_stops(trips)
    shared_sequence_key = F.when(
        F.col("here.shared") | F.col("following.shared"), F.struct(*_STOP_SEQUENCE_KEY)
    )
    pairs = consecutive_pairs(
        sequenced_stops,
        _TRIP_REPORT_KEY,
        "stop_sequence",
        F.col("stop_id"),
        representative_stop,
    )
    edges = materialise(
        pairs.select(
            *_edge_endpoints(), shared_sequence_key.alias("shared_place")
        ).distinct(),
        "steps",
    )

    extra_edges = (
        edges.filter(F.isnotnull("shared_place"))
        .select("source", "shared_place.*")
        .withColumn(
            "stop_sequence",
            F.explode(F.array("stop_sequence", F.col("stop_sequence") + 1)),
        )
        .join(sequenced_stops, list(_STOP_SEQUENCE_KEY))
    )
    return edges.select("source", "target").union(
        extra_edges.select("source", "stop_id")
    )
