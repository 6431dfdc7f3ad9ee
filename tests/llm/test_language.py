import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwarden.llm import jobs
from feedwarden.llm.language import fit_language_model
from feedwarden.llm.suffix_automaton import build_automaton, count_phrases
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, collect_tuples, read_sample_rows

ENGLISH = "the weather is fine and the children are playing"
RUSSIAN = "погода хорошая и дети играют на улице"


def create_labelled_docs(spark, rows):
    return documents(spark, rows, lang=pa.string())


def predict_languages(spark, model, *texts):
    predictions_df = documents(spark, enumerate(texts)).withColumn(
        "best", model.predict("text")
    )
    return [
        row[1:]
        for row in sorted(
            collect_tuples(predictions_df, "doc_id", "best.lang", "best.score")
        )
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.text("abcé", max_size=60), st.text("abcdé", min_size=1, max_size=60))
def test_count_phrases_uses_greedy_longest_match(reference, text):
    reference, remaining, expected_count = reference.encode(), text.encode(), 0
    while remaining:
        remaining = remaining[
            max(
                1, sum(remaining[: i + 1] in reference for i in range(len(remaining)))
            ) :
        ]
        expected_count += 1
    assert count_phrases(
        build_automaton(reference), np.frombuffer(text.encode(), np.uint8)[:, None]
    ) == [expected_count]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path
):
    baseline_df = jobs.document_languages(spark, small_dir)
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in baseline_df.filter("held_out").collect()]
    )
    docs_df = jobs.read_corpus_table(spark, small_dir, "documents").repartition(5)
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        jobs.document_languages(spark, str(tmp_path)).collect(), baseline_df.collect()
    )


def test_edge_case_rows(spark):
    rows = [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (None, RUSSIAN, "ru")]
    rows += [(2, None, "fr"), (3, "12 !", "de"), (4, "abc", None)]
    model = fit_language_model(create_labelled_docs(spark, rows))
    assert model.languages == ["en", "ru"]
    predictions = predict_languages(
        spark,
        model,
        None,
        "",
        "42 — 😀",
        "ДЕТИ",
        f"{RUSSIAN} " * 1000 + f"{ENGLISH} " * 30_000,
    )
    assert predictions[:3] == [("und", 0)] * 3 and [
        lang for lang, _ in predictions[3:]
    ] == ["ru", "en"]


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        create_labelled_docs(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")])
    )
    assert predict_languages(spark, model, "weather") == [("a", 0.5)]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            create_labelled_docs(
                spark, [(doc_id, ENGLISH, lang) for doc_id, lang in enumerate("abc")]
            ),
            max_languages=2,
        )


def test_empty_input(spark):
    model = fit_language_model(create_labelled_docs(spark, []))
    assert predict_languages(spark, model) == [] and predict_languages(
        spark, model, ENGLISH
    ) == [("und", 0)]
