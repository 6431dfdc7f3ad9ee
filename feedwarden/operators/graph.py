"""Connected components and shortest paths on a DataFrame of edges from `source` to `target`.

Transit networks consist of long chains, so an algorithm that advances one edge per Spark job needs as many jobs as the
longest line has stops. Instead, edges are partitioned into blocks of bounded size, each task traverses its own block,
and joins propagate the results across block boundaries (Tian et al., "From 'Think Like a Vertex' to 'Think Like a
Graph'", 2013). Every step is checkpointed to shared storage, so losing an executor recomputes at most one step.
"""

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.groups import null_safe_join, union_by_name
from feedwarden.workspace import materialise, partition_per_core, working_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 200_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each `node` that has an edge to another node, with its `component`, labelled by a representative node."""
    with working_tables(edges.sparkSession, "contraction") as checkpoint:
        components_df = _contract_graph(
            edges, edges_per_block, lambda df: checkpoint(partition_per_core(df))
        )
        return materialise(
            partition_per_core(components_df.drop("place")), "components"
        )


def shortest_paths(
    edges: DataFrame, origin: str, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each `node` reachable from `origin`, with its shortest `distance` and the fewest `hops` at that distance.

    Edges must have a non-negative integer `length`. Each iteration writes only the nodes whose paths improved, and the
    search ends when none of them has an outgoing edge in another block.
    """
    spark = edges.sparkSession
    with working_tables(spark, "search") as checkpoint:
        edges = _assign_blocks_by_connectivity(
            checkpoint(edges.select("source", "target", "length")),
            edges_per_block,
            checkpoint,
        )
        node_blocks_df = checkpoint(
            edges.select(F.col("source").alias("node"), "block").distinct()
        )
        origin_values = [F.lit(origin), F.lit(0).cast("bigint"), F.lit(0), F.lit(-1)]
        path_updates = [
            spark.range(1)
            .select(*origin_values)
            .toDF("node", "distance", "hops", "found_by")
        ]
        while not (
            frontier := path_updates[-1]
            .join(node_blocks_df, "node")
            .where("found_by != block")
        ).isEmpty():
            active_edges_df = edges.join(
                frontier.select("block").distinct(), "block", "left_semi"
            )
            found = (
                frontier.groupBy("block")
                .cogroup(active_edges_df.groupBy("block"))
                .applyInPandas(_run_block_dijkstra, path_updates[0].schema)
            )
            path_updates.append(
                checkpoint(
                    _improvements(checkpoint(found), union_by_name(path_updates))
                )
            )
        return materialise(
            _min_path_per_node(union_by_name(path_updates)).drop("found_by"), "paths"
        )


def _min_path_per_node(paths_df: DataFrame) -> DataFrame:
    min_path = F.min(F.struct("distance", "hops", "found_by")).alias("path")
    return paths_df.groupBy("node").agg(min_path).select("node", "path.*")


def _improvements(found: DataFrame, known: DataFrame) -> DataFrame:
    # Set `found_by` to null on known paths. Nulls sort first, so known paths win ties.
    existing_paths_df = known.withColumn("found_by", F.lit(None)).join(
        found, "node", "left_semi"
    )
    return _min_path_per_node(found.union(existing_paths_df)).dropna(subset="found_by")


def _contract_graph(
    edges: DataFrame, edges_per_block: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each `node` with its `component` and `place`, a sort key that tends to keep neighbours close together.

    Each level contracts every connected component within a block into one node. Conflicting labels that different
    blocks assign to a node form the next level's edges. Labels are chosen by hash, so the graph shrinks by a constant
    factor per level for any id distribution (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    node_type = dict(edges.dtypes)["source"]
    schema = f"node {node_type}, name {node_type}, step int, at_home boolean"
    levels = []
    edges = checkpoint(_normalize_edges(edges))
    while edge_count := edges.count():
        bidirectional_df = edges.union(edges.select("target", "source"))
        ranked_df = bidirectional_df.withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(F.lit(len(levels)), endpoint)
                for endpoint in edges.columns
            }
        )
        partitioned_df = _assign_range_blocks(
            ranked_df, math.ceil(2 * edge_count / edges_per_block), "source", "target"
        )
        labels_df = checkpoint(
            partitioned_df.groupBy("block").applyInPandas(_contract_block, schema)
        )
        min_label_aggs = (
            F.min("name").alias("component"),
            F.array(F.min_by("step", "name")).alias("place"),
        )
        levels.append(
            min_labels_df := labels_df.where("at_home")
            .groupBy("node")
            .agg(*min_label_aggs)
        )
        if 2 * edge_count <= edges_per_block:
            break
        label_edges_df = null_safe_join(labels_df, min_labels_df, ["node"]).selectExpr(
            "name as source", "component as target"
        )
        edges = checkpoint(_normalize_edges(label_edges_df))

    components_df = (
        levels.pop()
        if levels
        else edges.toDF("node", "component").withColumn("place", F.array(F.lit(0)))
    )
    for level_df in reversed(levels):
        merged_df = level_df.join(
            components_df.toDF("component", "merged_into", "outer_place"),
            "component",
            "left",
        )
        sort_key = F.coalesce(F.concat("outer_place", "place"), "place").alias("place")
        components_df = merged_df.select(
            "node", F.coalesce("merged_into", "component").alias("component"), sort_key
        )
    return components_df


def _assign_blocks_by_connectivity(
    edges: DataFrame, edges_per_block: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `block` so that paths rarely cross blocks. Partitioning by target spreads out a hub's outgoing edges."""
    num_blocks = math.ceil(edges.count() / edges_per_block)
    if num_blocks <= 1:
        return _assign_range_blocks(edges, num_blocks)
    labelled_df = edges.join(
        _contract_graph(edges, edges_per_block, checkpoint).withColumnRenamed(
            "node", "target"
        ),
        "target",
    )
    return checkpoint(
        _assign_range_blocks(
            labelled_df, num_blocks, "component", "place", "source"
        ).select(*edges.columns, "block")
    )


def _assign_range_blocks(
    edges: DataFrame, num_blocks: int, *order_cols: str
) -> DataFrame:
    """Range-partition the edges by `order_cols` and add the partition id as `block`."""
    if num_blocks <= 1:
        return edges.withColumn("block", F.lit(0))
    return edges.repartitionByRange(num_blocks, *order_cols).withColumn(
        "block", F.spark_partition_id()
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    undirected_df = (
        edges.where(F.col("source") != F.col("target"))
        .select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
    )
    return undirected_df.distinct()


def _contract_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the lowest-ranked node connected to it within one block, using depth-first search.

    `step` is the visit order. `at_home` is true if the block contains an outgoing edge of the node.
    """
    neighbours = defaultdict(list)
    for source, target in zip(edges.source, edges.target):
        neighbours[source].append(target)
        neighbours[target].append(source)
    ranks = dict(zip(edges.source, edges.source_rank)) | dict(
        zip(edges.target, edges.target_rank)
    )

    labels = {}
    for root in sorted(ranks, key=ranks.get):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    sources = set(edges.source)
    return pd.DataFrame(
        [
            (node, label, step, node in sources)
            for step, (node, label) in enumerate(labels.items())
        ]
    )


def _run_block_dijkstra(frontier: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra within one block, starting from all frontier nodes."""
    out_edges = defaultdict(list)
    for source, target, length in zip(edges.source, edges.target, edges.length):
        out_edges[source].append((target, length))

    queue = sorted(zip(frontier.distance, frontier.hops, frontier.node))
    settled = {}
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (distance, hops)
            for target, length in out_edges[node]:
                heapq.heappush(queue, (distance + length, hops + 1, target))
    block = frontier.block.iloc[0]
    return pd.DataFrame([(node, *path, block) for node, path in settled.items()])
