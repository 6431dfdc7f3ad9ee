from collections import Counter, defaultdict
from itertools import cycle

import pyarrow as pa
import pytest

from feedwarden.llm import jobs
from feedwarden.llm.mixing import cyclic_weights, plan_mix
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    collect_tuples,
    generate_text,
    read_sample_rows,
    words_of,
)


def create_docs_with_source(spark, rows):
    return documents(spark, rows, source=pa.string())


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def reference_targets(sizes):
    weight_by_source = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weight_by_source[source] for source in sizes if source not in capped
        )
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in sizes
            if source not in capped
            and words_per_weight * weight_by_source[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: capped.get(source, words_per_weight * weight_by_source[source])
                for source in sizes
            }
        capped |= newly_capped


def assert_targets_are_met(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets, usage = reference_targets(sizes), usage.collect()
    expected = [
        (doc_id, len(words_of(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal([row[:4] for row in usage], expected)
    for row in usage:
        sampled_words[row.source] += row.taken
        assert row.taken <= 3 * row.size
        assert (
            abs(row.taken - row.size * row.target / max(row.source_size, 1)) <= row.size
        )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_sample_mix_meets_targets_and_is_deterministic(spark, small_dir):
    usage_df = jobs.source_mix(spark, small_dir)
    assert_targets_are_met(
        usage_df, read_sample_rows(small_dir, "documents", "doc_id", "text", "source")
    )
    rerun_df = jobs.plan_source_mix(
        jobs.read_corpus_table(spark, small_dir, "documents").repartition(7)
    ).usage()
    assert_rows_equal(rerun_df.collect(), usage_df.collect())


def test_blocks_are_full_and_every_prefix_approximates_source_weights(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 50), "aaaabc"[doc_id % 6])
        for doc_id in range(400)
    ]
    docs_df = create_docs_with_source(spark, rows)
    chunks = (
        plan_mix(docs_df, weights(spark, a=5, b=3, c=2), block_words=16)
        .texts(docs_df)
        .collect()
    )
    assert chunks == sorted(chunks, key=lambda chunk: (chunk.slot, chunk.position))

    blocks = defaultdict(list)
    for chunk in chunks:
        block = blocks[chunk.slot, chunk.source]
        assert chunk.position == len(block) and chunk.row == "mine"
        block += words_of(chunk.text)
        assert (
            block[chunk.position :]
            == words_of(rows[chunk.doc_id][1])[chunk.first_word :][: chunk.n_words]
        )
    assert (
        len({slot for slot, _ in blocks}) == len(blocks)
        and sum(len(block) != 16 for block in blocks.values()) <= 3
    )

    running_counts = Counter()
    for num_blocks, (_, source) in enumerate(blocks, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - num_blocks * share) <= 4
            for name, share in zip("abc", (0.5, 0.3, 0.2))
        )


def test_excludes_unweighted_sources_and_enforces_epoch_cap_when_total_is_unreachable(
    spark,
):
    docs_df = create_docs_with_source(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate("abcd")
        ],
    )
    usage_df = plan_mix(
        docs_df, weights(spark, a=1, b=0, c=None, e=4), max_epochs=2
    ).usage()
    assert sorted(collect_tuples(usage_df, "source", "target", "taken")) == [
        ("a", 20, 20),
        ("b", 0, 0),
        ("c", 0, 0),
        ("d", 0, 0),
    ]


def test_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "one", "B"),
        (None, generate_text(0, 900), None),
        (4, generate_text(4, 100_000), "😀"),
    ]
    rows += [
        (5, generate_text(5, 9000), "￿"),
        (5, generate_text(6, 70), "￿"),
        (6, generate_text(7, 30_000), ""),
    ]
    docs_df = create_docs_with_source(spark, rows + rows[-1:])
    mix = plan_mix(docs_df, cyclic_weights(docs_df, [5, 2, 1]))
    assert_targets_are_met(mix.usage(), rows)
    output_word_count = sum(
        len(words_of(row.text)) for row in mix.texts(docs_df).collect()
    )
    assert output_word_count == sum(row.taken for row in mix.usage().collect())


def test_empty_input(spark):
    docs_df = create_docs_with_source(spark, [])
    mix = jobs.plan_source_mix(docs_df)
    assert mix.usage().collect() == mix.texts(docs_df).collect() == []
