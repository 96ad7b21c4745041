"""Test language identification for held-out accuracy and edge cases."""

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.documents import read_table
from millrace.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
    collect_row_multiset,
)

# Use ten synthetic languages so that the language bitmask spans more than one byte.
ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "äöü", "αβγ", "日本語"]


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, make_random_text(n, 300, alphabet), alphabet)
        for n, alphabet in enumerate(ALPHABETS)
    ]
    invalid_rows = [
        (20, None, "abc"),
        (21, make_random_text(21, 300, "xyz"), None),
        (22, "123", "def"),
    ]
    return fit_language_filters(documents(spark, rows + invalid_rows))


def test_predicts_language_of_held_out_documents(spark, medium_sample):
    labels_df = read_table(spark, medium_sample, "documents").select("doc_id", "lang")
    rows = (
        queries.document_languages(spark, medium_sample)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_depends_only_on_text(spark, filters):
    rows = [
        (n, make_random_text(50 + n, 20, alphabet).upper(), "wrong")
        for n, alphabet in enumerate(ALPHABETS)
    ]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert [row.lang_pred for row in sorted(predictions)] == ALPHABETS


def test_prediction_uses_full_text(spark, filters):
    text = make_random_text(1, 20_000, "abc") + " " + make_random_text(2, 30_000, "def")
    (prediction,) = identify_languages(documents(spark, [(1, text)]), filters).collect()
    assert prediction.lang_pred == "def" and prediction.score == pytest.approx(
        0.6, abs=0.03
    )


def test_score_corrects_for_false_positives(spark):
    rng = np.random.default_rng(0)
    # Random filters: the first matches about half of all n-grams, the second matches none.
    random_filters = LanguageFilters(
        ("a", "b"), (4,), (rng.random((1, 1 << 16)) < 0.8).astype(np.uint8)
    )
    (prediction,) = identify_languages(
        documents(spark, [(1, make_random_text(1, 5000))]), random_filters
    ).collect()
    assert prediction.score < 0.05


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = [(1, "same words", "a"), (2, "same words", "b"), (2, "same words", "b")]
    corpus_df = documents(spark, rows)
    predictions_df = identify_languages(corpus_df, fit_language_filters(corpus_df))
    assert collect_row_multiset(predictions_df) == {(1, "b", 1.0): 1, (2, "b", 1.0): 2}


def test_edge_case_rows(spark, filters):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15!")]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in rows]
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(900, 0), (901, 0), (902, 0), (1, 0)}


def test_filter_drops_unknown_languages_and_preserves_columns(spark, filters):
    known_rows = [
        (1, make_random_text(1, 30, "abc")),
        (None, make_random_text(2, 30, "αβγ")),
    ]
    corpus_df = documents(
        spark, [*known_rows, (3, make_random_text(3, 30, "xyz")), (4, None), (5, "...")]
    )
    filtered_df = filter_by_language_score(corpus_df, filters)
    assert collect_row_multiset(filtered_df) == collect_row_multiset(
        documents(spark, known_rows)
    )
    assert get_physical_plan(filtered_df).count("apply(") == 1


def test_empty_tables(spark, filters):
    assert identify_languages(documents(spark, []), filters).count() == 0
    untrained_filters = fit_language_filters(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "word")]), untrained_filters
    )
    assert collect_row_multiset(predictions_df) == {(1, "und", 0.0): 1}
