"""Tests for the block-max index and toxicity scoring. The toxic terms are made-up nonsense words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from consensa.llm import jobs
from consensa.llm.neighbours import BlockMaxIndex
from consensa.llm.ragged import SparseRows, lengths_to_offsets
from consensa.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    sample_text_from_vocabulary,
    with_clashing_columns,
    write_input_tables,
)

WORDS = generate_random_text("words", 2000).split()
TOXIC_WORDS = ["zorgle", "snurk", "wibbö", "quux"]


def build_index(matrix: np.ndarray, block_rows: int) -> BlockMaxIndex:
    rows, terms = matrix.nonzero()
    return BlockMaxIndex(
        SparseRows(
            terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(axis=1))
        ),
        block_rows,
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            n,
            f"{sample_text_from_vocabulary(n, 80, WORDS)} {sample_text_from_vocabulary(n, 3 * (n % 5 == 0), TOXIC_WORDS)}",
            int(n % 5 == 0),
        )
        for n in range(800)
    ]
    return make_documents_df(spark, rows, "toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(
        with_clashing_columns(labelled),
        with_clashing_columns(labelled.filter("doc_id < 600")),
        k=7,
    )


@pytest.mark.parametrize("block_rows", [1, 4, 64])
def test_index_matches_brute_force_with_many_ties(block_rows):
    rng = np.random.default_rng(block_rows)
    matrix = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.15) / 4
    index = build_index(matrix, block_rows)
    for query in matrix[:100]:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:5] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (
            actual_rows.tolist() == expected_rows
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_index(np.linspace(1, 2, 4000)[:, None], 4)
    scored_segments = []
    original_score = index._score

    def spy_score(segments, weights):
        scored_segments.extend(segments)
        return original_score(segments, weights)

    monkeypatch.setattr(index, "_score", spy_score)
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        3999,
        3998,
        3997,
    ]
    assert len(scored_segments) < 10


def test_scores_held_out_texts_with_evidence(labelled, model):
    for row in score_toxicity(labelled.filter("doc_id >= 600"), model).collect():
        if row.doc_id % 5:
            assert row.score < 0.05
        else:
            similarities = [example.similarity for example in row.evidence]
            assert (
                row.score > 0.9
                and len(similarities) == 7
                and similarities == sorted(similarities, reverse=True)
            )
            assert all(
                example.toxic == 1 and example.doc_id in range(0, 600, 5)
                for example in row.evidence
            )


def test_similarities_match_tf_idf_cosine_over_full_corpus(labelled, model):
    texts = dict(rows_of(labelled, "doc_id", "text"))
    term_counts = np.array(
        [[texts[n].split().count(word) for word in TOXIC_WORDS] for n in range(800)]
    )
    idf = 1 + np.log(801 / (1 + (term_counts > 0).sum(axis=0)))
    vectors = (term_counts > 0) * (1 + np.log(np.maximum(term_counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in score_toxicity(
        labelled.filter("doc_id >= 600 AND toxic = 1"), model
    ).collect():
        expected = sorted(vectors[:600] @ vectors[row.doc_id], reverse=True)[:7]
        assert [example.similarity for example in row.evidence] == pytest.approx(
            expected
        )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "WIBBÖ!!"),
        (3, "snurk"),
        (3, "snurk"),
        (4, sample_text_from_vocabulary(0, 300_000, WORDS) + " quux"),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    scores = [
        score
        for (score,) in rows_of(score_toxicity(df, model).orderBy("doc_id"), "score")
    ]
    assert [score > 0.5 for score in scores] == [True, False, False, True, True, True]
    assert 0 < scores[1] == scores[2] and scores[3] == scores[4] < 1
    assert rows_of(score_toxicity(df.limit(0), model)) == []


@pytest.mark.parametrize(
    ("known", "expected"), [("false", 0.1), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_handles_single_class_and_empty_training_sets(labelled, known, expected):
    scored_df = score_toxicity(labelled, fit_toxicity(labelled, labelled.filter(known)))
    assert rows_of(scored_df.select("score").distinct()) == [
        (pytest.approx(expected, abs=0.01),)
    ]


def test_job_excludes_held_out_labels_from_training(spark, labelled, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    input_dir = write_input_tables(
        tmp_path,
        documents=labelled.drop("toxic"),
        labels=labelled.filter(is_held_out).drop("text"),
    )
    assert (
        jobs.compute_toxicity_scores(spark, input_dir)
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_job_recall_and_false_positive_rate_on_sample_data(spark, sample_folder):
    input_dir = sample_folder.replace("sf0.01", "sf0.1")
    predictions_df = (
        jobs.compute_toxicity_scores(spark, input_dir)
        .join(jobs.read(spark, input_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rate_by_label = dict(
        rows_of(predictions_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
