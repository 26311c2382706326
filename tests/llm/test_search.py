"""Tests for exact top-k search."""

import math
import random

import pytest

from consensa.llm import jobs, sql
from consensa.llm.search import plan_tiles, search_top_k
from consensa.sources.tables import literal_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import rows_of, with_clashing_columns, write_input_tables

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_matches_brute_force_with_many_ties(spark, tile_rows):
    rng = random.Random(1)
    vectors = {
        n: {term: rng.randint(-2, 2) for term in rng.sample(range(-3, 9), n % 5)}
        for n in range(60)
    }
    corpus_df = literal_table(
        spark,
        [(n, list(vector), list(vector.values())) for n, vector in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )
    expected = []
    for query_id in range(0, 60, 3):
        scores = {
            n: sum(w * vectors[n].get(term, 0) for term, w in vectors[query_id].items())
            for n in vectors
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:4]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    assert (
        sorted(
            rows_of(
                search_top_k(
                    corpus_df.filter("vec_id % 3 = 0"), corpus_df, 4, tile_rows
                )
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [0], [9]),
        (2, [0], [3]),
        (None, [0], [9]),
        (3, None, None),
    ]
    corpus_df = with_clashing_columns(
        literal_table(
            spark, [*rows, (4, [0], [None]), (5, [], [])], SPARSE_VECTOR_SCHEMA
        )
    )
    assert sorted(
        rows_of(search_top_k(corpus_df.filter("vec_id = 1"), corpus_df, 5))
    ) == [(1, 1, 2, 6), (1, 2, 5, 0)]
    assert (
        rows_of(search_top_k(corpus_df, corpus_df.limit(0), 5))
        == rows_of(search_top_k(corpus_df.limit(0), corpus_df, 5))
        == []
    )


def test_tiles_respect_row_and_entry_limits(spark):
    narrow_df, wide_df = (
        spark.range(100).selectExpr(f"sequence(1, {n_terms}) AS terms")
        for n_terms in (2, 300)
    )
    assert plan_tiles(narrow_df, wide_df, tile_rows=50, tile_entries=1000) == (2, 30)
    assert plan_tiles(
        narrow_df.limit(0), wide_df, tile_rows=1000, tile_entries=100_000
    ) == (1, 1)


def test_scores_are_exact_beyond_double_precision(spark):
    corpus_df = literal_table(
        spark,
        [(0, [0, 1], [2**30, 1]), (1, [0], [2**30]), (2, [0, 1], [2**30, 1])],
        SPARSE_VECTOR_SCHEMA,
    )
    assert sorted(
        rows_of(search_top_k(corpus_df.filter("vec_id = 0"), corpus_df, 2))
    ) == [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60)]


def test_job_matches_sql_on_invalid_vectors(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        None,
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [None, 1.0],
        [],
        [0.25],
        [0.1] * 50_000,
    ]
    rows = [
        (base_id + i, vector)
        for base_id in (0, 49, 96)
        for i, vector in enumerate(vectors)
    ]
    input_dir = write_input_tables(
        tmp_path,
        embeddings=literal_table(spark, rows, "vec_id long, embedding array<float>"),
    )
    assert_matches_sql(
        jobs.find_nearest_embeddings(spark, input_dir),
        sql.NEAREST_EMBEDDINGS_SQL,
        input_dir,
    )


def test_job_matches_sql_on_sample_data(spark, sample_folder):
    assert_matches_sql(
        jobs.find_nearest_embeddings(spark, sample_folder),
        sql.NEAREST_EMBEDDINGS_SQL,
        sample_folder,
    )
