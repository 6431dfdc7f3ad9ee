"""Cluster near duplicates using tiled comparisons, without materialising the full list of matching pairs.

Rows with the same `content` are first collapsed into one row with a `node` (their minimum id) and a count of `copies`.
Candidate nodes form a `group`, which is split into tiles of bounded size. Each task compares two tiles and emits two
values per node: its link count and a representative of its local connected component. The output is therefore linear
in the number of nodes, even when every node is linked to every other.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.arrays import label_connected_components
from feedwarden.llm.frames import map_groups
from feedwarden.operators.graph import connected_components
from feedwarden.operators.groups import with_group_aggregates

TILE_PAIR_KEY = ["group", "low_tile", "high_tile"]

# Takes two arrays of row indices into a batch and returns the boolean adjacency matrix between them.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


def explode_tile_pairs(nodes: DataFrame, partner_tiles: Column) -> DataFrame:
    """Replicate each node once per tile in `partner_tiles`, the array of tiles to compare its own `tile` with."""
    exploded = nodes.withColumn("partner", F.explode(partner_tiles))
    pair_columns = {
        "low_tile": F.least("tile", "partner"),
        "high_tile": F.greatest("tile", "partner"),
    }
    return exploded.withColumns(pair_columns).drop("partner")


def in_open_tile_pairs(
    nodes: DataFrame, crowded: DataFrame, tiles_per_node: Column
) -> DataFrame:
    """Assign nodes to tile pairs: one tile per group in `nodes`, and as many as needed per oversized `crowded` group.

    The `settled` nodes of an oversized group are already known to be in one cluster. They get separate tiles, which are
    compared with the other tiles but not with each other, so a group of near-identical nodes needs no tile pairs
    regardless of its size.
    """
    is_settled = F.col("settled")
    open_tiles = F.col("open_tiles")
    settled_tiles = F.col("settled_tiles")
    conditions = {"open_tiles": ~is_settled, "settled_tiles": is_settled}
    tile_counts = (
        F.ceil(F.sum(tiles_per_node * condition.cast("int"))).alias(name)
        for name, condition in conditions.items()
    )
    with_tile_counts = with_group_aggregates(crowded, ["group"], *tile_counts)
    node_hash = F.xxhash64("node")
    tile = F.when(is_settled, open_tiles + F.pmod(node_hash, settled_tiles)).otherwise(
        F.pmod(node_hash, open_tiles)
    )
    partner_tiles = F.sequence(
        F.lit(0),
        F.when(is_settled, open_tiles).otherwise(open_tiles + settled_tiles) - 1,
    )
    multi_tile = explode_tile_pairs(
        with_tile_counts.filter(open_tiles > 0).withColumn("tile", tile), partner_tiles
    )
    single_tile = explode_tile_pairs(nodes.withColumn("tile", F.lit(0)), F.lit([0]))
    return single_tile.union(multi_tile.select(single_tile.columns))


def find_links(
    tile_pairs: DataFrame, make_comparison: Callable[[pa.RecordBatch], Comparison]
) -> DataFrame:
    """Return each tile pair's linked nodes, with their `links` count (including copies) and component `leader`."""

    def compare_tiles(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> pa.RecordBatch:
        compare = make_comparison(batch)
        tiles, low_tiles, high_tiles, copies = (
            batch[name].to_numpy()
            for name in ("tile", "low_tile", "high_tile", "copies")
        )
        link_counts = np.zeros(len(batch), np.int64)
        leaders = np.arange(len(batch))
        for start, stop in pairwise(group_offsets):
            left, right = (
                start + np.flatnonzero(tiles[start:stop] == side[start])
                for side in (low_tiles, high_tiles)
            )
            if len(left) and len(right):
                adjacency = compare(left, right)
                rows, columns = np.nonzero(
                    np.triu(adjacency, 1)
                    if low_tiles[start] == high_tiles[start]
                    else adjacency
                )
                sources, targets = left[rows], right[columns]
                np.add.at(link_counts, sources, copies[targets])
                np.add.at(link_counts, targets, copies[sources])
                leaders[start:stop] = start + label_connected_components(
                    stop - start, sources - start, targets - start
                )
        output_columns = {
            "content": batch["content"],
            "node": batch["node"],
            "leader": batch["node"].take(leaders),
        }
        return pa.record_batch({**output_columns, "links": link_counts}).filter(
            link_counts > 0
        )

    return map_groups(
        tile_pairs,
        TILE_PAIR_KEY,
        compare_tiles,
        "content binary, node long, leader long, links long",
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` at either end of a node-to-leader edge with its connected `component`."""
    return connected_components(edges.selectExpr("node as source", "leader as target"))


def build_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return, per linked `content`, the `n_links` of each of its rows and its cluster's minimum id as `class_id`."""
    components = with_group_aggregates(
        find_connected_components(edges), ["component"], F.min("node").alias("smallest")
    )
    link_counts = edges.groupBy("content").agg(F.sum("links").alias("links"))
    joined = nodes.join(link_counts, "content", "left").join(components, "node", "left")
    return joined.select(
        "content",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("smallest", "node").alias("class_id"),
    ).filter("n_links > 0")


def with_clusters(rows: DataFrame, clusters: DataFrame, id_column: str) -> DataFrame:
    """Add `n_links`, `class_id` and `kept`. A row without links forms a singleton cluster."""
    class_id = F.coalesce("class_id", id_column)
    return rows.join(clusters, "content", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": class_id,
            "kept": F.equal_null(class_id, id_column),
        }
    )
