"""The abusive texts in these tests are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwarden.llm import jobs
from feedwarden.llm.label_model import fit_label_model
from feedwarden.llm.toxicity import fit_toxicity
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    collect_tuples,
    generate_text,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def predict_scores(spark, model, *texts):
    scored_df = documents(spark, enumerate(texts)).withColumn(
        "score", model.score("text")
    )
    return [score for _, score in sorted(collect_tuples(scored_df, "doc_id", "score"))]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(3)
    y_true = rng.random(20_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.7, 0.4],
        [0.02, 0.05, 0.01, 0.03, 0.02, 0.3],
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(np.int8)[
        :, [0, 1, 2, 3, 4, 5, 5]
    ]
    patterns, weights = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, weights.astype(float), np.full(len(weights), np.nan)
    )

    assert model.accuracies == pytest.approx(
        [y_true[flags == 1].mean() for flags in votes.T], abs=0.04
    )
    assert model.correlations[5, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_label_model_trusts_rare_language_labeling_functions_without_overlap():
    common = [1, 1, 1, 1, 0, 0, 0, 0]
    rare = [[0] * 4 + row for row in np.eye(4, dtype=int).tolist()]
    no_votes = [0] * 8
    votes = np.array([common, *rare, no_votes] * 2)
    weights = np.array([600.0, 30, 30, 30, 30, 9000] * 2)
    model = fit_label_model(
        votes, weights, np.array([1] * 5 + [0] + [np.nan] * 6), positive_kinds=6
    )
    assert model.posterior(np.array(rare)).min() > 0.95


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_pdf = jobs.toxicity_scores(spark, large_dir).toPandas()
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        jobs.read_corpus_table(spark, large_dir, "labels").toPandas()
    )
    assert held_out_pdf.query("predicted == 1").toxic.mean() >= 0.95
    # Low-quality documents are often labelled toxic despite containing no abuse, so exclude them from recall.
    assert held_out_pdf.query("toxic == 1 and quality == 1").predicted.mean() >= 0.9


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path
):
    baseline = jobs.toxicity_scores(spark, small_dir).collect()
    is_held_out = F.col("doc_id").isin([row.doc_id for row in baseline if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = jobs.read_corpus_table(spark, small_dir, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_corpus_table(spark, small_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(jobs.toxicity_scores(spark, str(tmp_path)).collect(), baseline)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    abusive_phrases = [
        "you stupid idiot",
        "shut up, pathetic scum",
        "worthless trash, moron",
        "disgusting loser",
    ]
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40)
            + f" {abusive_phrases[doc_id // 5 % 4]} zorblat" * (doc_id % 5 == 0),
        )
        for doc_id in range(300)
    ]
    model = fit_toxicity(documents(spark, rows), create_labels_df(spark, []))
    new_word_score, clean_score = predict_scores(
        spark, model, "«ZORBLAT»", generate_text("clean", 40)
    )
    assert new_word_score >= 0.7 and clean_score < 0.1


def test_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30) + f" grumb{doc_id}" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(150)] + [
        (0, 0),
        (None, 1),
        (160, None),
        (999, 1),
        (300, 1),
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "grumb"),
        rows[0],
        (1, generate_text("long", 100_000)),
    ]
    model = fit_toxicity(documents(spark, rows), create_labels_df(spark, labels))
    null_score, empty_score, stem_score, long_text_score = predict_scores(
        spark, model, None, "", "Grumbish!", "fine " * 200_000 + "grumbs"
    )
    assert null_score == empty_score < 0.1 and min(stem_score, long_text_score) >= 0.7


def test_empty_input(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert predict_scores(spark, model) == [] and predict_scores(
        spark, model, "anything"
    ) == [0.5]
