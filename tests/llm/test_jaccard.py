import math
from itertools import combinations

import pytest

from feedwarden.llm import jaccard, jobs, links, lsh_forest
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    components_from_pairs,
    documents,
    apply_random_edits,
    collect_tuples,
    generate_text,
    read_sample_rows,
    words_of,
)

COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def reference_components(rows, shingle_size=5, threshold=0.8):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }

    shingles = {
        i: build_shingles(words_of(text))
        for i, (doc_id, text) in enumerate(rows)
        if doc_id is not None and words_of(text)
    }

    def jaccard_similarity(left, right):
        intersection_size = len(shingles[left] & shingles[right])
        return intersection_size / (
            len(shingles[left]) + len(shingles[right]) - intersection_size
        )

    pairs = [
        pair
        for pair in combinations(shingles, 2)
        if jaccard_similarity(*pair) >= threshold
    ]
    return components_from_pairs([doc_id for doc_id, _ in rows], pairs)


def test_sample_matches_brute_force_pairwise_comparison(spark, sample_dir):
    expected = reference_components(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        collect_tuples(jobs.near_duplicates(spark, sample_dir), *COLUMNS), expected
    )


def test_tiling_preserves_all_edges_in_large_clusters_and_chains(spark):
    base_text = generate_text("base", 300)
    chain_words = generate_text("road", 900).split()
    shared_prefix = generate_text("shared", 60)
    texts = [apply_random_edits(base_text, seed, seed % 6) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 10)]
    texts += [f"{shared_prefix} {generate_text(seed, seed % 30)}" for seed in range(90)]
    rows = list(enumerate(texts))
    result_df = jaccard.cluster_by_jaccard(documents(spark, rows), tile_nodes=16)
    assert_rows_equal(collect_tuples(result_df, *COLUMNS), reference_components(rows))


def test_large_near_duplicate_cluster_needs_no_cross_tile_comparisons(
    spark, monkeypatch
):
    def spy(*args):
        tile_pairs_df = original(*args)
        cross_tile_counts.append(tile_pairs_df.filter("low_tile != high_tile").count())
        return tile_pairs_df

    cross_tile_counts = []
    original = links.in_open_tile_pairs
    base_text = generate_text("base", 300)
    monkeypatch.setattr(links, "in_open_tile_pairs", spy)
    docs_df = documents(
        spark,
        [(doc_id, apply_random_edits(base_text, doc_id, 2)) for doc_id in range(3000)],
    )
    assert set(
        collect_tuples(jaccard.cluster_by_jaccard(docs_df), "n_links", "class_id")
    ) == {(2999, 0)}
    assert cross_tile_counts == [0, 0]


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair_id in range(400):
        words = generate_text(pair_id, 104, 10**9).split()
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 - pair_id % 2])),
        ]
    link_counts = dict(
        collect_tuples(
            jaccard.cluster_by_jaccard(documents(spark, rows)), "doc_id", "n_links"
        )
    )
    assert link_counts == {doc_id: 1 - doc_id // 2 % 2 for doc_id, _ in rows}


def test_prefix_lengths_are_longest_that_meet_target_recall():
    for threshold, max_miss_rate in [(0.8, 1e-5), (0.5, 1e-2), (0.7, 1e-3)]:
        lengths = lsh_forest.prefix_lengths(threshold, max_miss_rate)
        longer_lengths = sorted(lengths)[1:] + [min(lengths) + 1]
        miss_rate, longer_miss_rate = (
            math.prod(1 - threshold**n for n in candidate)
            for candidate in (lengths, longer_lengths)
        )
        assert miss_rate <= max_miss_rate < longer_miss_rate
    assert (
        lsh_forest.prefix_lengths(0.99, 1e-5) == [lsh_forest.DEPTH] * lsh_forest.TREES
    )
    with pytest.raises(ValueError):
        lsh_forest.prefix_lengths(0.05, 1e-9)


LONG = generate_text("long", 200_000)
REPEATED = generate_text("repeated", 40)
EDGE_CASE_ROWS = [
    *[(1, None), (2, None), (3, ""), (4, " \n"), (None, LONG), (None, None)],
    *[
        (5, "two words"),
        (6, "two\twords "),
        (7, "Two words"),
        (8, LONG),
        (9, apply_random_edits(LONG, 0, 50)),
    ],
    *[
        (10, REPEATED),
        (10, REPEATED),
        (11, generate_text("one", 30)),
        (11, generate_text("other", 30)),
    ],
]


def test_edge_case_rows(spark):
    assert_rows_equal(
        collect_tuples(
            jaccard.cluster_by_jaccard(documents(spark, EDGE_CASE_ROWS)), *COLUMNS
        ),
        reference_components(EDGE_CASE_ROWS),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = (1, 2, 3, 4, None, None, 5, 7, 8, 10, 11, 11)
    assert_rows_equal(
        collect_tuples(deduplicated_df, "doc_id", "row"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_input(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).collect() == []
