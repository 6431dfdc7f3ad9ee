import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwarden.llm import frames
from feedwarden.llm.arrays import merge_intervals, label_connected_components
from feedwarden.llm.words import Words, tokenize_lowercase
from tests.llm.corpus import components_from_pairs, collect_tuples, words_of

property_test_settings = settings(database=None, deadline=None, derandomize=True)
TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\r\x00\xa0é😀", max_size=30), max_size=5
)


@property_test_settings
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.as_arrow().to_pylist() == [
        word.encode() for text in texts for word in words_of(text)
    ]


@property_test_settings
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    hashes = Words(pa.array(texts, pa.string())).gram_hashes(ngram_size).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * position + "y" + "x" * (40 - position) for position in range(41)]
    assert len(set(Words(pa.array(variants)).hashes())) == 41


def test_tokenize_lowercase_strips_unicode_punctuation():
    words = tokenize_lowercase(pa.array(["«Été»—ПРИВЕТ, x1!"]))
    assert words.as_arrow().cast("string").to_pylist() == ["été", "привет", "x1"]


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_label_is_minimum_node_id(edges):
    roots = label_connected_components(20, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == [row[2] for row in components_from_pairs(range(20), edges)]


def test_merges_overlapping_but_not_adjacent_intervals():
    starts, stops = merge_intervals(np.array([9, 0, 1, 4]), np.array([10, 4, 2, 9 + 1]))
    assert (starts.tolist(), stops.tolist()) == ([0, 4], [4, 10])


def test_cumulative_offset_continues_across_buckets_of_a_key(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    offsets_df = frames.with_cumulative_offset(
        df, "key", frames.integer_divide("id", 7), ["id"], F.col("id")
    )
    assert dict(collect_tuples(offsets_df, "id", "offset")) == {
        row_id: sum(range(row_id % 2, row_id, 2)) for row_id in range(100)
    }


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, bounds):
        return pa.record_batch(
            {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    df = spark.range(90_000).select(F.least(F.col("id") % 9, F.lit(6)).alias("key"))
    sizes_df = frames.map_groups(
        df, ["key"], compute_group_sizes, "key long, size long"
    )
    assert sorted(collect_tuples(sizes_df, "key", "size")) == [
        *((key, 10_000) for key in range(6)),
        (6, 30_000),
    ]
