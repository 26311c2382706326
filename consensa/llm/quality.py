"""Text quality scoring with ordinal regression on hashed features.

Features are words, word shapes (``Aaaa,`` or ``99%``), and buckets for text length and type-token ratio, all hashed
into one weight vector. Feature extraction and scoring run on the executors; only the features of a bounded sample of
labelled texts are collected to the driver, to fit the weights and thresholds.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.llm.frames import ModelBroadcast, sample_labelled_examples
from consensa.llm.ordinal import fit_ordinal, sigmoid
from consensa.llm.ragged import (
    SparseRows,
    count_terms,
    offsets_to_row_indices,
    sparse_from_arrow,
    sparse_to_arrow,
)
from consensa.llm.words import ALPHANUMERIC_TABLE, apply_text_udf, hash_words

N_FEATURES = 1 << 16
# Map letters and digits to their character class; non-ASCII bytes are treated as lowercase letters.
_SHAPE_TABLE = bytes.maketrans(
    (
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "\t\n\v\f\r"
    ).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b" " * 5 + b"a" * 128,
)
# The first feature indices are reserved for length buckets (log2) and type-token ratio buckets (steps of 0.1).
_LENGTH_CLASSES, _VARIETY_CLASSES = 32, 11
_N_CLASSES = _LENGTH_CLASSES + _VARIETY_CLASSES
_CLASS_WEIGHT = 0.25


class QualityModel(NamedTuple):
    """Shared feature ``weights``, the observed ``grades`` in ascending order, and the ``thresholds`` between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    penalty: float = 0.3,
) -> QualityModel:
    """Fit a model on ``ratings`` (``doc_id`` and a numeric ``grade``, higher is better) with any number of grades.

    The training sample is limited to ``max_examples`` untruncated texts and ``max_bytes``. See
    ``sample_labelled_examples`` for how nulls, duplicate rows and duplicate texts are handled.
    """
    examples = sample_labelled_examples(
        documents, ratings, "grade", max_examples, max_bytes
    )
    features = apply_text_udf(
        lambda texts: sparse_to_arrow(_extract_features(texts)),
        "struct<terms: array<int>, weights: array<float>>",
    )
    with_features = examples.select("rank", "label", features.alias("features"))
    sample = (
        with_features.select("rank", "label", "features.*").toArrow().sort_by("rank")
    )
    grades, grade_indices = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_ordinal(
        sparse_from_arrow(sample), grade_indices, N_FEATURES, len(grades), penalty
    )
    return QualityModel(weights, grades.astype(float), thresholds)


def grade(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep``.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true if it is at least ``min_probability``.
    Scores depend only on the full text, so identical texts get identical results, even with null or duplicate ids.
    Null text is scored as an empty string. A model trained on no ratings returns null grades and keeps every row; one
    trained on a single grade always predicts that grade. Empty input returns an empty DataFrame.
    """
    broadcast_model = ModelBroadcast(documents.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: _predict(texts, broadcast_model.value, min_grade),
        "struct<expected_grade: double, tail_probability: double>",
    )
    keep = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return (
        documents.select("doc_id", prediction.alias("graded"))
        .select("doc_id", "graded.*")
        .withColumn("keep", keep)
    )


def _predict(
    texts: list[bytes], model: QualityModel, min_grade: float
) -> pa.StructArray:
    field_names = ["expected_grade", "tail_probability"]
    if not len(model.grades):
        return pa.StructArray.from_arrays(
            [pa.nulls(len(texts), pa.float64())] * 2, field_names
        )
    features = _extract_features(texts)
    scores = np.bincount(
        offsets_to_row_indices(features.bounds),
        model.weights[features.terms] * features.weights,
        len(texts),
    )
    tail_probs = sigmoid(
        scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    )
    expected_grades = (-np.diff(tail_probs) * model.grades).sum(axis=1)
    return pa.StructArray.from_arrays(
        [expected_grades, tail_probs[:, np.searchsorted(model.grades, min_grade)]],
        field_names,
    )


def _extract_features(texts: list[bytes]) -> SparseRows:
    """Build the sparse feature matrix, with one row per text.

    Words and shapes are weighted by the square root of their relative frequency, so length alone does not change their
    contribution to the score.
    """
    text_indices = np.arange(len(texts))
    word_rows, word_features = _hash_tokens(texts, ALPHANUMERIC_TABLE)
    shape_rows, shape_features = _hash_tokens(texts, _SHAPE_TABLE)
    n_words = np.bincount(word_rows, minlength=len(texts))
    n_tokens = np.maximum(n_words + np.bincount(shape_rows, minlength=len(texts)), 1)
    n_distinct = np.diff(count_terms(word_rows, word_features, len(texts)).bounds)
    length_buckets = np.log2(n_words + 1).astype(np.int64)
    diversity_buckets = _LENGTH_CLASSES + 10 * n_distinct // np.maximum(n_words, 1)
    row_indices = np.concatenate([word_rows, shape_rows, text_indices, text_indices])
    terms, counts, offsets = count_terms(
        row_indices,
        np.concatenate(
            [word_features, shape_features, length_buckets, diversity_buckets]
        ),
        len(texts),
    )
    weights = np.where(
        terms < _N_CLASSES,
        _CLASS_WEIGHT,
        np.sqrt(2 * counts / n_tokens[offsets_to_row_indices(offsets)]),
    )
    return SparseRows(terms.astype(np.int32), weights.astype(np.float32), offsets)


def _hash_tokens(
    texts: list[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hashed feature index of every token."""
    tokens = hash_words(texts, translation_table)
    return offsets_to_row_indices(tokens.bounds), _N_CLASSES + (
        tokens.hashes % np.uint64(N_FEATURES - _N_CLASSES)
    ).astype(np.int64)
