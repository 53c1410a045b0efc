"""Test ordinal regression on data simulated from known parameters, and quality grading on held-out texts."""

from random import Random

import numpy as np
import pytest

from closebook.llm.ordinal_regression import OrdinalModel
from closebook.llm.quality_classifier import grade_documents, fit_grade_model
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)

RATINGS = "doc_id bigint, grade int"


def make_graded_text(rng, grade):
    """Generate text for a grade: 1 is all caps, 2 is repetitive, 4 contains a variant of a fake insult and 5 is clean."""
    text = prose(rng, rng.randint(40, 120))
    text_by_grade = {
        1: text.upper().replace(" ", "!! "),
        2: " ".join(text.split()[:4] * 20),
        5: text,
    }
    return text_by_grade.get(
        grade, f"{text} grumpf{rng.choice(['', 'en', 'ish', str(rng.random())[2:5]])}"
    )


@pytest.fixture(scope="module")
def rated():
    rng = Random(8)
    grades = rng.choices([1, 2, 4, 5], [1, 1, 1, 4], k=900)
    return documents([make_graded_text(rng, grade) for grade in grades]), grades


@pytest.fixture(scope="module")
def model(frame, corpus, rated):
    rows, grades = rated
    ratings = [
        *enumerate(grades[:600]),
        (None, 1),
        (700, None),
        (0, grades[0]),
        (123_456, 1),
    ]
    return fit_grade_model(
        with_clashing_columns(corpus(rows)), frame(RATINGS, ratings), max_rows=500
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.5, 0.8, 0, 0, 0])
    thresholds = [-1.0, 0.5, 2.5]
    feature_matrix = rng.random((20_000, len(weights))) < 0.4
    ratings = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    features = list(map(np.flatnonzero, feature_matrix))
    fitted_model = OrdinalModel.fit(features, 10.0 * ratings, penalty=1.0)
    assert fitted_model.grades == (0, 10, 20, 30)
    assert np.allclose(fitted_model.thresholds, thresholds, atol=0.1)
    assert np.allclose(
        [fitted_model.weights.get(feature, 0) for feature in range(len(weights))],
        weights,
        atol=0.1,
    )
    assert OrdinalModel.fit(features, ratings, penalty=200.0).weights.keys() == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize(
    "features", [[[], [], [], []], [[1], [2], [3], [4]], [[7], [7], [7], [7]]]
)
def test_uninformative_features_fit_only_class_priors(features):
    fitted_model = OrdinalModel.fit(
        [np.array(row, np.int64) for row in features],
        np.array([0, 1, 1, 1]),
        penalty=0.3,
    )
    assert fitted_model.weights == {} and fitted_model.thresholds == pytest.approx(
        [-np.log(3)], abs=0.05
    )


def test_predicts_grades_for_held_out_texts(corpus, rated, model):
    rows, grades = rated
    graded = grade_documents(corpus(rows[600:]), model, min_grade=5).collect()
    assert list(model.thresholds) == sorted(model.thresholds)
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in graded]) < 0.15
    )
    assert np.mean([row.kept == (grades[row.doc_id] == 5) for row in graded]) > 0.98


def test_computes_expected_grade_and_tail_probability_from_thresholds(corpus):
    fixed_model = OrdinalModel((1.0, 2.0, 5.0), (-np.log(3), np.log(3)), {})
    docs_df = corpus(documents(["anything"]))
    graded = [
        grade_documents(docs_df, fixed_model, min_grade).first()
        for min_grade in (1, 2, 3, 6)
    ]
    assert [row.tail_probability for row in graded] == pytest.approx([1, 0.75, 0.25, 0])
    assert [row.kept for row in graded] == [True, True, False, False]
    assert graded[0].expected_grade == pytest.approx(0.25 * 1 + 0.5 * 2 + 0.25 * 5)


def test_grades_all_edge_case_rows(corpus, model):
    result_df = grade_documents(
        with_clashing_columns(corpus(odd_documents())), model, 5
    )
    graded = result_df.collect()
    assert len(graded) == len(odd_documents()) and all(
        1 <= row.expected_grade <= 5 for row in graded
    )
    assert {row.score for row in graded if not row.text} == {0}
    assert_clashing_columns_preserved(result_df, but=("score", "kept"))
    assert grade_documents(corpus([]), model, 5).collect() == []


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, True)), ([(0, 3)], (3, 0, False))]
)
def test_handles_fewer_than_two_distinct_grades(frame, corpus, ratings, expected):
    docs_df = corpus(documents([None]))
    assert (
        grade_documents(
            docs_df, fit_grade_model(docs_df, frame(RATINGS, ratings)), 4
        ).first()[-3:]
        == expected
    )
