"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

A single scan computes a MinHash signature for every text, and texts with identical shingle sets collapse into one node.
An LSH forest assigns the nodes to candidate groups of likely near-duplicates. Only then are the texts fetched, once
each, to compute exact similarities within each group.

Jaccard distance satisfies the triangle inequality. So in a group too large for one tile, all texts within half the
maximum distance of the centroid are linked to each other, and their links are counted without pairwise comparison.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.llm import links
from feedwarden.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    mix64,
    to_struct_array,
    to_binary,
)
from feedwarden.llm.frames import DOCUMENT_KEY, join_without_broadcast, pack_rows
from feedwarden.llm.lsh_forest import (
    SIGNATURE_LENGTH,
    find_candidate_groups,
    compute_signatures,
)
from feedwarden.llm.words import Words, map_texts
from feedwarden.operators.groups import with_group_aggregates
from feedwarden.workspace import materialise, partition_per_core, working_tables

# Shingle budget per node in a tile. Longer texts count as multiple nodes towards the tile's capacity.
SHINGLES_PER_NODE = 1024

# Number of members sampled by hash to build a group's centroid, which is the shingles found in a majority of them.
CENTROID_TEXTS = 5

_INCIDENCE_CELLS = 1 << 22


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    tile_nodes: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id`, `n_links` and whether it is `kept` as the first of its cluster.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least `threshold`. There are no false
    positives, and a pair exactly at the threshold is found with probability at least `recall`. A cluster is a connected
    component, and its `class_id` is its smallest id. Words are split on ASCII whitespace and are not normalised.

    A text shorter than `shingle_words` words is a single shingle. Rows with a null id or no words are never linked and
    always kept. Duplicate rows are linked like any other copies, and all of them are kept if their id is kept. Text
    length is unlimited, other columns are ignored, and empty input produces empty output.
    """
    clustered = _cluster_documents(docs, shingle_words, threshold, recall, tile_nodes)
    return clustered.select("doc_id", "class_id", "n_links", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    tile_nodes: int = 512,
) -> DataFrame:
    """Return the rows that `cluster_by_jaccard` keeps, with all columns, deduplicating linked rows by id and text."""
    linked = _cluster_documents(
        docs, shingle_words, threshold, recall, tile_nodes
    ).filter("n_links > 0")
    duplicate_keys = (
        linked.groupBy(*DOCUMENT_KEY, "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_keys = materialise(partition_per_core(duplicate_keys), "near-duplicates")
    rows = pack_rows(docs)
    unaffected = join_without_broadcast(rows, duplicate_keys, DOCUMENT_KEY, "left_anti")
    exact_duplicates = join_without_broadcast(
        rows, duplicate_keys.filter("kept"), DOCUMENT_KEY, "left_semi"
    )
    return unaffected.union(exact_duplicates.dropDuplicates(DOCUMENT_KEY)).select(
        "row.*"
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    recall: float,
    tile_nodes: int,
) -> DataFrame:
    texts = pack_rows(docs.select("doc_id", "text")).select(*DOCUMENT_KEY, "row.*")
    sketch = map_texts(
        partial(_compute_sketches, shingle_words),
        "content binary, shingles long, signature binary",
        "text",
    )

    with working_tables(docs.sparkSession, "jaccard") as write:

        def checkpoint(df: DataFrame) -> DataFrame:
            return write(partition_per_core(df))

        sketches = write(texts.select(*DOCUMENT_KEY, "doc_id", sketch.alias("sketch")))
        is_comparable = F.col("doc_id").isNotNull() & (F.col("sketch.shingles") > 0)
        sketches = sketches.withColumn(
            "content", F.when(is_comparable, F.col("sketch.content"))
        )
        representative = F.min(
            F.struct(*DOCUMENT_KEY, "sketch.shingles", "sketch.signature")
        ).alias("first")
        nodes = (
            sketches.filter(is_comparable)
            .groupBy("content")
            .agg(representative, F.count("*").alias("copies"))
        )
        nodes = checkpoint(
            nodes.select(
                "content", "copies", "first.*", F.col("first.doc").alias("node")
            )
        )

        candidates = nodes.drop("signature").join(
            find_candidate_groups(nodes, threshold, recall, tile_nodes, checkpoint),
            "node",
        )
        verified_links = _verify_candidates(
            candidates, texts, shingle_words, threshold, tile_nodes, checkpoint
        )
        clustered = links.with_clusters(
            sketches, checkpoint(links.build_clusters(nodes, verified_links)), "doc_id"
        )
        return materialise(
            partition_per_core(clustered.drop("sketch", "content")), "text-classes"
        )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_nodes: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the exact links within each candidate `group`, in the output format of `links.find_links`."""
    candidates = candidates.withColumn(
        "tiles",
        F.greatest(F.col("shingles") / SHINGLES_PER_NODE, F.lit(1)) / tile_nodes,
    )
    candidates = with_group_aggregates(
        candidates, ["group"], (F.sum("tiles") <= 1).alias("fits")
    )
    candidates = join_without_broadcast(texts, candidates, DOCUMENT_KEY)
    candidates = checkpoint(
        candidates.select(
            "group", "fits", "tiles", "content", "node", "copies", "text"
        ).distinct()
    )

    oversized = candidates.filter("NOT fits")
    similarity = map_texts(
        partial(_similarity_to_centroid, shingle_words), "double", "text", "centre"
    )
    oversized = with_group_aggregates(
        oversized, ["group"], _centroid_agg(shingle_words).alias("centre")
    )
    oversized = checkpoint(
        oversized.withColumn("settled", similarity > (1 + threshold) / 2).drop("centre")
    )

    tile_pairs = links.in_open_tile_pairs(
        candidates.filter("fits"), oversized, F.col("tiles")
    )
    pairwise_links = links.find_links(
        tile_pairs, partial(_make_jaccard_comparison, shingle_words, threshold)
    )
    clique_aggs = (F.min("node").alias("leader"), F.sum("copies").alias("rows"))
    cliques = with_group_aggregates(
        oversized.filter("settled"), ["group"], *clique_aggs
    )
    return checkpoint(
        pairwise_links.union(
            cliques.selectExpr("content", "node", "leader", "rows - copies")
        )
    )


def _hash_shingles(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the offsets that delimit the texts."""
    words = Words(texts)
    ngram_hashes = words.gram_hashes(shingle_words)
    sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = np.concatenate(
        [
            np.sort(ngram_hashes[start : start + size])
            for start, size in zip(words.bounds, sizes)
        ]
    )
    distinct_indices = run_offsets(
        sorted_hashes, np.repeat(np.arange(len(sizes)), sizes)
    )[:-1]
    return sorted_hashes[distinct_indices], np.searchsorted(
        distinct_indices, sizes_to_offsets(sizes)
    )


def _compute_sketches(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash `signature`, number of `shingles`, and 128-bit shingle set hash (`content`)."""
    shingles, offsets = _hash_shingles(shingle_words, texts)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    set_hashes = np.zeros((len(texts), 2), np.uint64)
    signatures = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint8)
    set_hashes[non_empty] = np.column_stack(
        [np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))]
    )
    signatures[non_empty] = compute_signatures(shingles, starts)
    return to_struct_array(
        content=to_binary(set_hashes),
        shingles=np.diff(offsets),
        signature=to_binary(signatures),
    )


def _centroid_agg(shingle_words: int) -> Column:
    """Build the aggregate expression for a group's centroid, serialised as its sorted shingle hashes."""

    @F.arrow_udf("binary")
    def majority_shingles(samples: pa.Array) -> pa.Array:
        frequencies = (
            np.unique(
                _hash_shingles(shingle_words, texts.values)[0], return_counts=True
            )
            for texts in samples
        )
        return pa.array(
            [
                shingles[2 * counts > CENTROID_TEXTS].tobytes()
                for shingles, counts in frequencies
            ],
            pa.binary(),
        )

    return majority_shingles(
        F.array(
            *(
                F.min_by("text", F.xxhash64("node", F.lit(seed)))
                for seed in range(CENTROID_TEXTS)
            )
        )
    )


def _similarity_to_centroid(
    shingle_words: int, texts: pa.Array, centres: pa.Array
) -> pa.Array:
    shingles, offsets = _hash_shingles(shingle_words, texts)
    similarities = []
    for text_shingles, centroid_bytes in zip(
        np.split(shingles, offsets[1:-1]), centres.to_pylist()
    ):
        centroid = np.frombuffer(centroid_bytes, np.uint64)
        intersection_size = len(
            np.intersect1d(text_shingles, centroid, assume_unique=True)
        )
        similarities.append(
            intersection_size / (len(text_shingles) + len(centroid) - intersection_size)
        )
    return pa.array(similarities)


def _make_jaccard_comparison(
    shingle_words: int, threshold: float, batch: pa.RecordBatch
) -> links.Comparison:
    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        row_indices = np.union1d(left, right)
        shingles, offsets = _hash_shingles(
            shingle_words, batch["text"].take(row_indices)
        )
        left = np.searchsorted(row_indices, left)
        right = np.searchsorted(row_indices, right)
        sizes = np.diff(offsets)
        intersections = _intersection_sizes(shingles, sizes, left, right)
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )

    return compare


def _intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets as incidence matrix products, one column block at a time."""
    order = np.argsort(elements)
    frequencies = np.diff(run_offsets(elements[order]))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(frequencies > 1)), frequencies[frequencies > 1]
    )
    intersections = np.zeros((len(left), len(right)))
    for start, stop in pairwise(
        run_offsets(columns // (_INCIDENCE_CELLS // len(sizes)))
    ):
        block_columns = columns[start:stop] - columns[start]
        incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        incidence[set_ids[start:stop], block_columns] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
