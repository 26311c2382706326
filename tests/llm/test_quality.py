"""Tests for ordinal regression and quality grading. The noisy texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from consensa.llm import jobs
from consensa.llm.ordinal import fit_ordinal, ordinal_loss
from consensa.llm.quality import fit_quality, grade
from consensa.llm.ragged import SparseRows
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    sample_text_from_vocabulary,
    with_clashing_columns,
)

WORDS = generate_random_text("words", 200).split()


def generate_text_with_quality(
    seed: int, quality_grade: int, n_words: int = 120
) -> str:
    """Generate text for a quality grade from 1 to 4. Lower grades contain more noise words."""
    return sample_text_from_vocabulary(
        seed,
        n_words,
        WORDS + ["###", "BUY!!", "$$$"] * {1: 400, 2: 70, 3: 18, 4: 0}[quality_grade],
    )


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    n_rows, n_terms = matrix.shape
    return SparseRows(
        np.tile(np.arange(n_terms), n_rows),
        matrix.ravel(),
        np.arange(n_rows + 1) * n_terms,
    )


@pytest.fixture(scope="module")
def rated(spark):
    return make_documents_df(
        spark,
        [(n, generate_text_with_quality(n, n % 4 + 1), n % 4 + 1) for n in range(600)],
        "grade int",
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality(
        with_clashing_columns(rated),
        with_clashing_columns(rated.filter("doc_id < 400")),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    objective = ordinal_loss(
        to_sparse_rows(rng.normal(size=(50, 3))), rng.integers(0, 4, 50), 3, penalty=0.5
    )
    params = rng.normal(size=6)
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        [-1, 0.5, 3], features @ [2, -1] + rng.logistic(size=20_000)
    )
    weights, thresholds = fit_ordinal(
        to_sparse_rows(features), grades, 2, 4, penalty=0.1
    )
    assert [*weights, *thresholds] == pytest.approx([2, -1, -1, 0.5, 3], abs=0.1)


def test_predicts_held_out_grades(rated, model):
    assert (
        model.grades.tolist() == [1, 2, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )
    rows = (
        grade(rated.filter("doc_id >= 400"), model, min_grade=3)
        .join(rated, "doc_id")
        .collect()
    )
    assert np.mean([round(row.expected_grade) == row.grade for row in rows]) > 0.9
    assert np.mean([row.keep == (row.grade >= 3) for row in rows]) > 0.95


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text_with_quality(0, 1)),
        (3, "twice"),
        (3, "twice"),
    ]
    rows.append((4, generate_text_with_quality(0, 4, 300_000)))
    df = with_clashing_columns(make_documents_df(spark, rows))
    graded_rows = rows_of(grade(df, model, min_grade=3))
    predictions_by_id = {row[0]: row[1:] for row in graded_rows}
    assert (
        len(graded_rows) == 6
        and len(set(graded_rows)) == 5
        and predictions_by_id[1] == predictions_by_id[2]
    )
    assert predictions_by_id[4][2] and not predictions_by_id[None][2]
    assert {
        row
        for min_grade in (1, 5)
        for row in rows_of(grade(df, model, min_grade), "tail_probability")
    } == {(1.0,), (0.0,)}
    assert rows_of(grade(df.limit(0), model, min_grade=3)) == []


def test_handles_fewer_than_two_training_grades(rated):
    single_row_df = rated.filter("doc_id = 0")
    assert rows_of(grade(single_row_df, fit_quality(rated, rated.limit(0)), 2)) == [
        (0, None, None, True)
    ]
    assert rows_of(
        grade(single_row_df, fit_quality(rated, rated.filter("grade = 3")), 2)
    ) == [(0, 3.0, 1.0, True)]


def test_job_accuracy_on_sample_data(spark, sample_folder):
    predictions_df = jobs.predict_quality_grades(spark, sample_folder).join(
        jobs.read(spark, sample_folder, "labels"), "doc_id"
    )
    accuracy = F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))
    assert predictions_df.filter("held_out").agg(accuracy).first()[0] > 0.95
