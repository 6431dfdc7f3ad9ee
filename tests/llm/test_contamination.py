import hashlib
import re
from collections import defaultdict

import pytest

from feedwarden.llm import jobs
from feedwarden.llm.contamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, collect_tuples, generate_text, read_sample_rows


def create_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_overlap(rows, items, window=13):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for i in range(max(len(words) - window + 1, 1)):
            ngram_index[words[i : i + window]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            (i, i + size)
            for size in set(map(len, ngram_index))
            for i in range(len(words) - size + 1)
        ]
        spans = [
            (start, stop) for start, stop in spans if words[start:stop] in ngram_index
        ]
        n_hit = len({i for span in spans for i in range(*span)})
        item_ids = sorted(
            {
                str(item_id)
                for start, stop in spans
                for item_id in ngram_index[words[start:stop]] - {None}
            }
        )
        yield doc_id, len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(
            words
        )


def assert_overlap_matches_reference(spark, rows, items, window=13, **kwargs):
    result_df = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), window, **kwargs
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_rows_equal(
        collect_tuples(result_df, *columns), reference_overlap(rows, items, window)
    )


def test_sample_matches_brute_force_ngram_lookup(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in reference_overlap(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        collect_tuples(jobs.benchmark_overlap(spark, sample_dir), "*"), expected
    )


@pytest.mark.parametrize("automaton_words", [60, 1000])
def test_matches_overlapping_and_short_items_with_one_or_more_automata(
    spark, automaton_words
):
    items = [
        (item_id, generate_text(f"item{item_id}", 2 + item_id % 7, vocabulary=6))
        for item_id in range(30)
    ]
    rows = [
        (doc_id, generate_text(doc_id, doc_id, vocabulary=7).upper())
        for doc_id in range(80)
    ]
    assert_overlap_matches_reference(
        spark, rows, items, window=4, automaton_words=automaton_words
    )


def test_hit_offsets_map_to_original_text(spark):
    text = "😀 Intro: WHAT is—été, (two+two)? Four. Outro"
    benchmark_df = create_benchmark_df(spark, [(9, "what is—été two two four")])
    result_df = find_contamination(
        documents(spark, [(1, "ü"), (2, text)]), benchmark_df
    )
    (hit,) = result_df.coalesce(1).filter("n_hit > 0").first().hits
    assert (hit.start, hit.stop, text[hit.first_char : hit.end_char]) == (
        2,
        7,
        "WHAT is—été, (two+two)? Four",
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13)
    docs_df = documents(
        spark,
        [
            (1, f"{item} {generate_text(1, 247)}"),
            (2, f"{item} {generate_text(2, 248)}"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_tuples(clean_df, "doc_id", "hits")) == [
        (2, "mine"),
        (3, "mine"),
    ]


def test_edge_case_rows(spark):
    item = generate_text("item", 20)
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "unnamed"),
        (10, item),
        (10, item),
        (9, item),
        (4, "É"),
    ]
    rows = [(1, None), (2, ""), (None, item), (3, "Unnamed"), (3, "Unnamed"), (4, "é")]
    rows.append((5, f"{generate_text(5, 200_000)} {item}"))
    assert_overlap_matches_reference(spark, rows, items)


def test_empty_corpus_or_benchmark(spark):
    assert_overlap_matches_reference(spark, [], [(1, "question")])
    assert_overlap_matches_reference(spark, [(1, "text")], [])
