"""Test the quality classifier for held-out accuracy and edge cases."""

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.documents import read_table
from millrace.llm.quality import QualityModelConfig, fit_quality_model, score_quality
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

FAST_SETTINGS = QualityModelConfig(updates=1500)


def make_corrupted_text(seed, n_words=40):
    """Generate synthetic corrupted text for the tests."""
    return make_random_text(seed, n_words).replace(" ", "$$ ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def collect_quality_scores(spark, model, rows):
    return [row.score for row in score_quality(documents(spark, rows), model).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_random_text(n, 40) if n % 2 else make_corrupted_text(n))
        for n in range(80)
    ] + make_edge_case_rows(100)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 7),
        (900, 1),
        (900, 0),
        (906, 1),
        (12345, 0),
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(80)] + edge_case_labels)
    return fit_quality_model(documents(spark, rows), labels_df, FAST_SETTINGS)


def test_predicts_held_out_labels(spark, medium_sample):
    result_df = queries.document_quality(spark, medium_sample)
    rows = result_df.join(
        read_table(spark, medium_sample, "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_subwords_generalize_to_unseen_words_at_any_position(spark, model):
    mostly_corrupted = f"{make_random_text(1, 2000)} {make_corrupted_text(2, 30_000)}"
    clean_score, corrupted_score, mixed_score = collect_quality_scores(
        spark,
        model,
        [
            (1, make_random_text(500, 40)),
            (2, make_corrupted_text(501)),
            (3, mostly_corrupted),
        ],
    )
    assert clean_score > 0.8 and corrupted_score < 0.2 and mixed_score < 0.2


def test_score_depends_only_on_document_text(spark, model):
    scores = collect_quality_scores(spark, model, make_edge_case_rows())
    assert scores == pytest.approx(
        collect_quality_scores(spark, model, make_edge_case_rows()[::-1])[::-1]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_training_respects_size_limits(spark):
    corpus_df = documents(spark, [(n, make_random_text(n, 3)) for n in range(200)])
    labels_df = labels(spark, [(n, n % 2) for n in range(200)])
    for limit in ({"max_examples": 2}, {"max_feature_bytes": 1000}):
        model = fit_quality_model(
            corpus_df, labels_df, QualityModelConfig(updates=400, **limit)
        )
        assert 0 < model.embeddings.any(axis=1).sum() < 150


def test_empty_tables(spark, model):
    assert collect_quality_scores(spark, model, []) == []
    untrained_model = fit_quality_model(
        documents(spark, []), labels(spark, []), FAST_SETTINGS
    )
    assert collect_quality_scores(spark, untrained_model, [(1, "text"), (2, None)]) == [
        0.5,
        0.5,
    ]
