import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.llm import jobs
from feedwarden.llm.arrays import sizes_to_offsets
from feedwarden.llm.fm_index import FMIndex
from feedwarden.llm.substrings import remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_tuples,
    generate_text,
    read_sample_rows,
    words_of,
)

WHITESPACE_SEPARATORS = ("\n", "\t", "\v", "\f", "\r", "  ", "\r\n", " \n\t ")


def reference_substring_dedup(rows, window):
    def ngrams(words):
        return (" ".join(words[i : i + window]) for i in range(len(words) - window + 1))

    counts = Counter(ngram for _, text in rows for ngram in ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams(words))
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(covered), " ".join(
            word for i, word in enumerate(words) if i not in covered
        )


def assert_dedup_matches_reference(spark, rows, window, **options):
    cleaned_df = remove_repeated_passages(documents(spark, rows), window, **options)
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in cleaned_df.collect()
    ]
    assert_rows_equal(actual, reference_substring_dedup(rows, window))


def replace_separator(text, position, separator):
    words = text.split(" ")
    return " ".join(words[:position]) + separator + " ".join(words[position:])


def sequences_strategy(alphabet_size):
    return st.lists(
        st.lists(st.integers(0, alphabet_size - 1), max_size=25), min_size=1, max_size=5
    ).filter(any)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(sequences_strategy(3), sequences_strategy(4), st.integers(1, 3))
def test_matching_statistics_return_longest_match_lengths(
    indexed, queries, min_occurrences
):
    counts = Counter(
        tuple(seq[start:stop])
        for seq in indexed
        for stop in range(len(seq) + 1)
        for start in range(stop)
    )
    expected = [
        sum(
            counts[tuple(seq[start:stop])] >= min_occurrences
            for stop in range(start + 1, len(seq) + 1)
        )
        for seq in queries
        for start in range(len(seq))
    ]
    flattened = [
        (np.array(sum(seqs, [])), sizes_to_offsets([len(seq) for seq in seqs]))
        for seqs in (indexed, queries)
    ]
    assert (
        FMIndex(*flattened[0])
        .matching_statistics(*flattened[1], min_occurrences)
        .tolist()
        == expected
    )


def test_sample_matches_reference(spark, sample_dir):
    expected = reference_substring_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 35
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_rows_equal(
        collect_tuples(jobs.repeated_passages(spark, sample_dir), "*"), expected
    )


@pytest.mark.parametrize("window", [1, 6, 35])
def test_small_shards_and_frequent_anchors_do_not_affect_results(spark, window):
    base = generate_text("base", 700)
    passage = generate_text("passage", 40)
    texts = [apply_random_edits(base, seed, 12) for seed in range(90)]
    texts += [
        f"{generate_text(seed, 30)}\n{passage}\t{generate_text(-seed, 30)}"
        for seed in range(1, 200)
    ]
    texts += [
        replace_separator(passage, 20, separator) for separator in WHITESPACE_SEPARATORS
    ]
    texts += [generate_text(seed, 200, vocabulary=4) for seed in range(10)] + [
        "la " * 300,
        "tick tock " * 18 + "tick",
    ]
    assert_dedup_matches_reference(
        spark, list(enumerate(texts)), window, shard_words=20_000, frequent_anchor=100
    )


def test_detects_frequent_passage_regardless_of_whitespace(spark):
    passage = generate_text("passage", 60)
    # A no-break space is not a word separator, so that copy shares no window with the others.
    texts = [passage] * 20 + [
        replace_separator(passage, 30, separator)
        for separator in (*WHITESPACE_SEPARATORS, "\N{NO-BREAK SPACE}")
    ]
    assert_dedup_matches_reference(
        spark, list(enumerate(texts)), 35, shard_words=500, frequent_anchor=10
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " é\n\na b  c\nend\n"), (2, "a b c"), (3, None)]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert sorted(collect_tuples(cleaned_df, "doc_id", "text", "removed", "row")) == [
        (1, " é\n\nend\n", [(1, 4)], "mine"),
        (2, "", [(0, 3)], "mine"),
        (3, None, [], "mine"),
    ]


def test_edge_case_rows(spark):
    long_text = generate_text("long", 120_000)
    duplicate_text = generate_text("twice", 35)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (None, long_text[5000:9000]),
        (None, generate_text("alone", 50)),
    ]
    rows += [
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text("short", 34)),
        (7, generate_text("short", 34)),
        (7, long_text[-900:]),
    ]
    assert_dedup_matches_reference(spark, rows, 35)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
