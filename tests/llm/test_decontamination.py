"""Tests for winnowing-based benchmark decontamination."""

import re

import numpy as np
import pytest

from consensa.llm import jobs, sql
from consensa.llm.decontamination import find_overlaps, winnow, remove_contaminated
from consensa.llm.words import ALPHANUMERIC_TABLE, hash_words
from consensa.sources.tables import literal_table
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    sample_text_from_vocabulary,
    with_clashing_columns,
    write_input_tables,
)

BENCHMARK_ITEM = generate_random_text("item", 30)


def make_benchmark_df(spark, rows):
    return literal_table(spark, rows, "item_id long, text string")


def brute_force_contamination(
    text: str, items: list[tuple[int, str]], window: int
) -> tuple[list[int], list[int]]:
    words = re.findall("[a-z]+", text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        width = min(window, len(item_words))
        item_windows = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in range(len(words)):
            if words[start : start + width] in item_windows:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 1), (7, 7)])
def test_matches_brute_force_on_three_word_vocabulary(spark, window, gram):
    items = [
        (n, sample_text_from_vocabulary(f"item {n}", length, "abc"))
        for n, length in enumerate([4, 5, 6, 8, 9, 10, 11, *[60] * 12])
    ]
    items.append((99, "a " * 15))
    texts = [
        *[sample_text_from_vocabulary(n, n, "abc") for n in range(150)],
        "a " * 40,
        *[text for _, text in items],
    ]
    for row in find_overlaps(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        window,
        gram,
    ).collect():
        matched_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (matched_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], items, window
        )
        assert (row.n_words, row.n_hit) == (
            len(texts[row.doc_id].split()),
            len(matched_positions),
        )


def test_winnowing_selects_a_third_of_ngrams_and_covers_every_window():
    positions, _ = winnow(
        hash_words([generate_random_text(0, 10_000).encode()], ALPHANUMERIC_TABLE),
        window=10,
        gram=6,
    )
    assert 3100 < len(positions) < 3600 and np.diff(positions).max() <= 5


def test_handles_edge_case_rows(spark):
    words = BENCHMARK_ITEM.split()
    nine_word_overlap = " ".join(words[:9])
    ten_word_overlap = ",\n".join(words[5:15]).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, nine_word_overlap),
        (3, ten_word_overlap),
        (None, ten_word_overlap),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
    ]
    rows.append((5, f"{generate_random_text(5, 300_000)} {ten_word_overlap}"))
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    benchmark_df = with_clashing_columns(
        make_benchmark_df(
            spark,
            [
                (7, BENCHMARK_ITEM),
                (7, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (8, None),
                (9, " ... "),
            ],
        )
    )
    assert rows_of(
        find_overlaps(docs_df, benchmark_df).orderBy("doc_id", "n_hit"),
        "n_words",
        "n_hit",
        "item_ids",
    ) == [
        (10, 10, [7]),
        (0, 0, []),
        (0, 0, []),
        (9, 0, []),
        (10, 10, [7]),
        (30, 30, [7]),
        (30, 30, [7]),
        (300_010, 10, [7]),
    ]
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and sorted(rows_of(clean_df, "doc_id", "text")) == rows[:3]
    )
    assert remove_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert rows_of(find_overlaps(docs_df.limit(0), benchmark_df)) == []


def test_job_sorts_item_ids_lexicographically(spark, tmp_path):
    benchmark_df = make_benchmark_df(
        spark, [(10, BENCHMARK_ITEM), (9, BENCHMARK_ITEM), (100, "Été"), (2, "one two")]
    )
    docs_df = make_documents_df(
        spark, [(1, f"ÉTÉ Été {BENCHMARK_ITEM}"), (2, "été one_two"), (3, None)]
    )
    data_dir = write_input_tables(tmp_path, documents=docs_df, benchmark=benchmark_df)
    assert_matches_sql(
        jobs.find_benchmark_overlaps(spark, data_dir),
        sql.BENCHMARK_OVERLAPS_SQL,
        data_dir,
    )


def test_job_matches_reference_sql_on_sample_data(spark, sample_folder):
    assert_matches_sql(
        jobs.find_benchmark_overlaps(spark, sample_folder),
        sql.BENCHMARK_OVERLAPS_SQL,
        sample_folder,
    )
