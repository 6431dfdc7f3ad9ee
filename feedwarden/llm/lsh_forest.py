"""A MinHash LSH forest that assigns similar sets to the same candidate group.

Each set's signature has 256 one-byte MinHash digits, and each of the 32 trees is a trie over eight of them (Bawa,
Condie and Ganesan, "LSH Forest", 2005). The prefix that two sets must share is shortened, one tree at a time, until a
pair at the similarity threshold is found with the target recall.

The subtrees under those prefixes are sorted and traversed bottom-up. Sets with enough matching signature digits are
merged into one group, and a branch that already forms a single group is not searched again. A large group of near
duplicates therefore costs about one comparison per leaf.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm import links
from feedwarden.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    label_connected_components,
)
from feedwarden.llm.frames import join_without_broadcast, map_groups
from feedwarden.operators.groups import with_group_aggregates

TREES, DEPTH = 32, 8
SIGNATURE_LENGTH = TREES * DEPTH

_HASH_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | 1
).astype(np.uint32)


def compute_signatures(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one MinHash signature row per non-empty set of 64-bit hashes, given each set's start offset."""
    hashes32 = elements.astype(np.uint32) | 1
    minima = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    return mix64(minima.astype(np.uint64)).astype(np.uint8)


def find_candidate_groups(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    tile_size: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each `node` whose `signature` is similar to another node's, with its candidate `group`."""
    # Split the allowed false negative rate evenly between prefix matching and the signature check.
    lengths, agreement = (
        tune(threshold, (1 - recall) / 2) for tune in (prefix_lengths, least_agreement)
    )
    prefixes = [
        F.substring("signature", tree * DEPTH + 1, length)
        for tree, length in enumerate(lengths)
    ]
    subtree_keys = F.array(
        *(F.xxhash64(F.lit(tree), prefix) for tree, prefix in enumerate(prefixes))
    )
    leaves = nodes.select("node", F.posexplode(subtree_keys).alias("tree", "group"))

    # Nearly all subtrees have a single leaf, so filter those out before joining in the signatures.
    shared_subtrees = checkpoint(leaves.groupBy("group").count().filter("count > 1"))
    leaves = checkpoint(
        join_without_broadcast(leaves, shared_subtrees, ["group"]).join(
            nodes.select("node", "signature"), "node"
        )
    )

    @F.arrow_udf("boolean")
    def signatures_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _count_matching_digits(from_binary(left), from_binary(right)) >= agreement
        )

    # For a subtree too large for one tile, pick a pivot by hash and group the leaves that match it.
    fits_in_tile = F.col("count") <= tile_size
    pivot = F.min_by(F.struct("node", "signature"), F.xxhash64("node", "group")).alias(
        "pivot"
    )
    oversized = with_group_aggregates(leaves.filter(~fits_in_tile), ["group"], pivot)
    pivot_columns = {
        "settled": signatures_match("signature", "pivot.signature"),
        "pivot": F.col("pivot.node"),
    }
    oversized = checkpoint(oversized.withColumns(pivot_columns))

    tile_pairs = links.in_open_tile_pairs(
        leaves.filter(fits_in_tile), oversized, F.lit(1 / tile_size)
    )
    edges = map_groups(
        tile_pairs,
        links.TILE_PAIR_KEY,
        partial(_merge_bottom_up, agreement),
        "node long, leader long",
    )
    return links.find_connected_components(
        edges.union(oversized.filter("settled").select("node", "pivot"))
    ).toDF("node", "group")


def prefix_lengths(threshold: float, miss_chance: float) -> list[int]:
    """Return per-tree prefix lengths, shortened in turn until the miss rate at `threshold` is at most `miss_chance`."""
    lengths = [DEPTH] * TREES
    while math.prod(1 - threshold**length for length in lengths) > miss_chance:
        if max(lengths) == 1:
            raise ValueError(
                f"{TREES} trees cannot reach this recall at a similarity of {threshold}."
            )
        lengths[lengths.index(max(lengths))] -= 1
    return lengths


def least_agreement(threshold: float, miss_chance: float) -> int:
    """Return how many matching digits to require so that the miss rate at `threshold` is at most `miss_chance`."""
    binomial_pmf = (
        math.comb(SIGNATURE_LENGTH, k)
        * threshold**k
        * (1 - threshold) ** (SIGNATURE_LENGTH - k)
        for k in range(SIGNATURE_LENGTH + 1)
    )
    return sum(cdf <= miss_chance for cdf in accumulate(binomial_pmf))


def _merge_bottom_up(
    agreement: int, leaves: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Sort each subtree so that every branch is contiguous, then merge groups from the deepest level up."""
    n_leaves = len(leaves)
    signatures = from_binary(leaves["signature"])
    paths = signatures.reshape(n_leaves, TREES, DEPTH)[
        np.arange(n_leaves), leaves["tree"].to_numpy()
    ]
    order = np.lexsort(
        [paths.view(">u8")[:, 0], np.repeat(bounds[:-1], np.diff(bounds))]
    )
    nodes = leaves["node"].to_numpy()[order]
    signatures = signatures[order]
    paths = paths[order]

    common_prefix_lengths = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    common_prefix_lengths[bounds[1:-1] - 1] = -1
    matches_next = _count_matching_digits(signatures[1:], signatures[:-1]) >= agreement
    group_ids = np.arange(n_leaves)
    for depth in np.unique(common_prefix_lengths[common_prefix_lengths >= 0])[::-1]:
        splits = np.flatnonzero(common_prefix_lengths == depth)
        matching_splits = splits[matches_next[splits]]
        group_ids = label_connected_components(
            n_leaves, group_ids[matching_splits], group_ids[matching_splits + 1]
        )[group_ids]
        branch_offsets = np.flatnonzero(
            np.r_[True, common_prefix_lengths < depth, True]
        )
        # Search a branch only if it has more than two leaves and merging adjacent leaves left it with several groups.
        group_changes = sizes_to_offsets(group_ids[1:] != group_ids[:-1])
        needs_search = (
            group_changes[branch_offsets[1:] - 1] > group_changes[branch_offsets[:-1]]
        ) & (np.diff(branch_offsets) > 2)
        split_branches = np.unique(np.searchsorted(branch_offsets, splits, "right") - 1)
        for branch in split_branches[needs_search[split_branches]]:
            span = slice(branch_offsets[branch], branch_offsets[branch + 1])
            _merge_candidate_groups(signatures[span], group_ids[span], agreement)

    leaders = nodes.copy()
    np.minimum.at(leaders, group_ids, nodes)
    return pa.record_batch({"node": nodes, "leader": leaders[group_ids]}).filter(
        nodes != leaders[group_ids]
    )


def _merge_candidate_groups(
    signatures: np.ndarray, group_ids: np.ndarray, agreement: int
) -> None:
    """Compare each leaf outside the largest group with the leaves of other groups, merging `group_ids` in place."""
    unique_ids, sizes = np.unique(group_ids, return_counts=True)
    unvisited = np.ones(len(group_ids), bool)
    for leaf in np.flatnonzero(group_ids != unique_ids[sizes.argmax()]):
        unvisited[leaf] = False
        candidates = np.flatnonzero(unvisited & (group_ids != group_ids[leaf]))
        matches = candidates[
            _count_matching_digits(signatures[candidates], signatures[leaf])
            >= agreement
        ]
        if len(matches):
            group_ids[np.isin(group_ids, group_ids[matches])] = group_ids[leaf]


def _count_matching_digits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1)
