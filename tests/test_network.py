"""Test the graph operators and stop network reports against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from random import Random
from statistics import median_low

import pytest

from feedwarden.operators import graph
from feedwarden.operators.graph import connected_components, shortest_paths
from feedwarden.plans import punctuality
from feedwarden.reports import network
from feedwarden.schemas import TRIPS
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal
from tests.plain_tables import group_rows, all_non_blank, read_sorted_rows


def pair_consecutive_stops(trips):
    """Yield the rows at each stop sequence of a trip report, paired with the rows at the next stop sequence."""
    valid_rows = (
        row
        for row in trips
        if (row.stop_sequence or 0) > 0 and all_non_blank(row.entity_id, row.stop_id)
    )
    rows_by_sequence = group_rows(valid_rows, "batch_id", "entity_id", "stop_sequence")
    for (*report_key, stop_sequence), current_rows in rows_by_sequence.items():
        if next_rows := rows_by_sequence.get((*report_key, stop_sequence + 1)):
            yield current_rows, next_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (source, target) for source, target in edges if labels[source] != labels[target]
    ]:
        for source, target in mismatched_edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    return labels


def reference_shortest_paths(edges, origin):
    best_costs = {origin: (0, 0)}
    previous_costs = None
    while best_costs != previous_costs:
        previous_costs = dict(best_costs)
        for source, target, length in edges:
            if source in best_costs:
                cost = (best_costs[source][0] + length, best_costs[source][1] + 1)
                best_costs[target] = min(cost, best_costs.get(target, cost))
    return [(node, *cost) for node, cost in best_costs.items()]


@pytest.fixture(scope="module")
def edges():
    """Build a graph with a high-degree hub, a chain of random node IDs, tied path lengths and a disconnected component."""
    rng = Random(3)
    chain_nodes = ["hub", *(f"n{i}" for i in rng.sample(range(100, 999), 7))]
    random_edges = [
        (f"t{rng.randrange(12)}", f"t{rng.randrange(12)}", rng.randrange(3))
        for _ in range(30)
    ]
    hub_edges = [("hub", f"s{i}", 9) for i in range(40)]
    chain_edges = [
        (source, target, 5) for source, target in zip(chain_nodes, chain_nodes[1:])
    ]
    return [
        *hub_edges,
        *chain_edges,
        *random_edges,
        ("s7", "t1", 1),
        ("island", "isle", 1),
        ("loop", "loop", 1),
        ("into", "hub", 1),
    ]


@pytest.mark.parametrize("edges_per_block", [12, 1000])
def test_connected_components_do_not_depend_on_block_size(
    spark, edges, edges_per_block
):
    unweighted_edges = [(source, target) for source, target, _ in edges]
    components = dict(
        connected_components(
            spark.createDataFrame(unweighted_edges, ["source", "target"]),
            edges_per_block,
        ).collect()
    )
    labels = {
        node: min(member for member in components if components[member] == component_id)
        for node, component_id in components.items()
    }
    non_loop_edges = [edge for edge in unweighted_edges if edge[0] != edge[1]]
    assert labels == reference_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )


@pytest.mark.parametrize("edges_per_block", [20, 1000])
def test_shortest_paths_do_not_depend_on_block_size(spark, edges, edges_per_block):
    paths_df = shortest_paths(
        spark.createDataFrame(edges, ["source", "target", "length"]),
        "hub",
        edges_per_block,
    )
    assert_rows_equal(paths_df.collect(), reference_shortest_paths(edges, "hub"))


def test_chain_with_random_ids_converges_quickly_and_leaves_one_checkpoint(
    spark, monkeypatch
):
    chain_nodes = ["hub", *(f"n{i}" for i in Random(5).sample(range(1000), 90))]
    edges = [
        (source, target, 1) for source, target in zip(chain_nodes, chain_nodes[1:])
    ]
    iterations = []
    original_improvements = graph._improvements
    monkeypatch.setattr(
        graph,
        "_improvements",
        lambda *args: iterations.append(1) or original_improvements(*args),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*"))
    paths_df = shortest_paths(
        spark.createDataFrame(edges, ["source", "target", "length"]),
        "hub",
        edges_per_block=60,
    )
    assert_rows_equal(paths_df.collect(), reference_shortest_paths(edges, "hub"))
    assert (
        len(iterations) <= 8
        and len(set(checkpoint_dir.glob("*")) - existing_checkpoints) == 1
    )


def test_stop_components(spark, data_dir):
    trips = read_sorted_rows(data_dir, TRIPS)
    stop_edges = {
        (source.stop_id, target.stop_id)
        for stop_pair in pair_consecutive_stops(trips)
        for source, target in product(*stop_pair)
    }
    labels = reference_connected_components(
        {row.stop_id for row in trips if all_non_blank(row.stop_id)}, stop_edges
    )
    component_sizes = Counter(labels.values())
    expected = [
        (stop, component, component_sizes[component])
        for stop, component in labels.items()
    ]
    assert_rows_equal(
        punctuality.stop_network_components(spark, data_dir).collect(), expected
    )


def test_travel_times(spark, data_dir):
    def get_stop_time(row):
        return next(
            (
                time
                for time in (row.arrival_time_utc, row.departure_time_utc)
                if (time or 0) > 0
            ),
            None,
        )

    travel_times = defaultdict(list)
    for stop_pair in pair_consecutive_stops(
        filter(get_stop_time, read_sorted_rows(data_dir, TRIPS))
    ):
        source, target = (
            max(rows, key=lambda row: row.trip_update_id) for rows in stop_pair
        )
        if 1 <= get_stop_time(target) - get_stop_time(source) <= 3600:
            travel_times[source.stop_id, target.stop_id].append(
                get_stop_time(target) - get_stop_time(source)
            )
    expected = reference_shortest_paths(
        [(*edge, median_low(seconds)) for edge, seconds in travel_times.items()], "HUB1"
    )
    assert len(expected) > 1
    assert_rows_equal(punctuality.hub_travel_times(spark, data_dir).collect(), expected)


def test_stops_with_same_sequence_connect_only_through_adjacent_sequence(spark):
    stops = [
        ("E1", 1, "A"),
        ("E1", 1, "B"),
        ("E1", 2, "C"),
        ("E2", 1, "X"),
        ("E2", 1, "Y"),
        ("E2", 3, "Z"),
    ]
    trips_df = make_dataframe(
        spark,
        TRIPS,
        [
            dict(zip(("entity_id", "stop_sequence", "stop_id"), values))
            for values in stops
        ],
    )
    expected = [
        *((stop, "A", 3) for stop in "ABC"),
        *((stop, stop, 1) for stop in "XYZ"),
    ]
    assert_rows_equal(network.stop_components(trips_df).collect(), expected)
