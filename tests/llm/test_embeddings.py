import math
from itertools import combinations

import numpy as np

from feedwarden.llm import embeddings, jobs
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    components_from_pairs,
    collect_tuples,
    read_sample_rows,
    with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "vec_id long, label string, embedding array<double>"
        )
    )


def reference_components(rows, threshold=0.98):
    def is_valid(vec_id, label, vector):
        return (
            vector
            and None not in (vec_id, label, *vector)
            and any(vector)
            and all(map(math.isfinite, vector))
        )

    unit_vectors = {
        i: np.array(row[2]) / math.hypot(*row[2])
        for i, row in enumerate(rows)
        if is_valid(*row)
    }
    pairs = [
        (left, right)
        for left, right in combinations(unit_vectors, 2)
        if (rows[left][1], len(unit_vectors[left]))
        == (rows[right][1], len(unit_vectors[right]))
        and unit_vectors[left] @ unit_vectors[right] >= threshold
    ]
    return components_from_pairs([row[0] for row in rows], pairs)


def test_sample_matches_brute_force_pairwise_comparison(spark, sample_dir):
    expected = reference_components(
        read_sample_rows(sample_dir, "embeddings", "vec_id", "label", "embedding")
    )
    assert_rows_equal(
        collect_tuples(jobs.embedding_duplicates(spark, sample_dir), *COLUMNS), expected
    )


def test_tiling_preserves_all_edges_in_clusters_and_chains(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 24)) * 0.8 ** np.arange(24)
    clustered = centroids[rng.zipf(1.5, 500) % 12] + rng.normal(size=(500, 24)) * 0.04
    ring = np.zeros((60, 24))
    ring[:, 0], ring[:, 1] = np.cos(np.arange(60) / 10), np.sin(np.arange(60) / 10)
    rotated = (
        np.concatenate([clustered, ring, ring[:5]])
        @ np.linalg.qr(rng.normal(size=(24, 24)))[0]
    )
    rows = [
        (i, "rare" if i % 9 == 0 else "hot", vector)
        for i, vector in enumerate(rotated.tolist())
    ]
    result_df = embeddings.cluster_by_cosine(vectors(spark, rows), tile_vectors=16)
    assert_rows_equal(collect_tuples(result_df, *COLUMNS), reference_components(rows))


def test_first_principal_axis_has_highest_variance(spark):
    rows = [(i, "a", [10.0, 0.1 * (i % 2), i % 7 - 3.0]) for i in range(70)]
    axes = embeddings.compute_principal_axes(vectors(spark, rows))
    assert np.allclose(axes.T @ axes, np.eye(3)) and abs(axes[2, 0]) > 0.99


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, "a", vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, None, [1.0, 2.0]),
        (21, None, [1.0, 2.0]),
        (None, "a", [1.0, 2.0]),
        (22, "b", [1.0, 2.0]),
    ]
    rows += [
        (23, "a", [1.0, 2.0]),
        (23, "a", [1.0, 2.0]),
        (24, "a", [1e200, 2e200]),
        (25, "a", [1e-200, 2e-200]),
    ]
    rows += [
        (26, "a", [-1.0, -2.0]),
        (27, "a", [1.0, 2.0, 0.0]),
        (28, "a", [1.0, 2.0, 0.1]),
    ]
    rows += [
        (29, "a", [3.0]),
        (30, "a", [4.0]),
        (31, "a", [1.0] * 5000),
        (32, "a", [2.0] * 5000),
    ]
    assert_rows_equal(
        collect_tuples(embeddings.cluster_by_cosine(vectors(spark, rows)), *COLUMNS),
        reference_components(rows),
    )


def test_empty_input(spark):
    assert embeddings.cluster_by_cosine(vectors(spark, [])).collect() == []
