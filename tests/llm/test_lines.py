"""Tests for line deduplication using an LSM-style index of sorted runs."""

import random

import pytest
from pyspark.sql import functions as F

from consensa.llm import jobs, sql
from consensa.llm.lines import LineIndex, deduplicate_lines, remove_duplicate_lines
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    with_clashing_columns,
    write_input_tables,
)

LINE = "a line that repeats"
OTHER = "another long line"
LINE_VARIANTS = [
    LINE,
    f" \t{LINE.upper()}\r",
    "",
    "short",
    "é" * 9,
    "é" * 10,
    "É" * 10,
    f" {LINE}",
    "  123456789  ",
]


def generate_mixed_texts(count: int) -> list[tuple[int, str]]:
    rng = random.Random(2)
    lines = LINE_VARIANTS + [generate_random_text(n, 4) for n in range(count)]
    return [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for n in range(count)
    ]


def brute_force_line_dedup(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    seen, result = set(), []
    for doc_id, text in rows:
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        result.append(
            (doc_id, "\n".join(line for line, key in keyed_lines if key not in seen))
        )
        seen.update(key for _, key in keyed_lines if len(key) >= 10)
    return result


@pytest.mark.parametrize("n_batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, n_batches):
    rows = generate_mixed_texts(80)
    assert sorted(
        rows_of(
            deduplicate_lines(make_documents_df(spark, rows), n_batches),
            "doc_id",
            "text",
        )
    ) == brute_force_line_dedup(rows)


def test_index_supports_reopening_compaction_and_replay(spark, tmp_path):
    rows = generate_mixed_texts(60)

    def run_batch(batch_id: int) -> list[tuple]:
        batch_df = make_documents_df(spark, rows[10 * batch_id : 10 * batch_id + 10])
        return sorted(
            rows_of(
                LineIndex(spark, str(tmp_path), fanout=2).deduplicate(
                    batch_df, batch_id
                ),
                "doc_id",
                "text",
            )
        )

    # Simulate an interrupted write, which leaves a directory without a _SUCCESS marker.
    (tmp_path / "level-0-batches-2-2-buckets-8-stopped").mkdir()
    assert [
        row for batch_id in range(6) for row in run_batch(batch_id)
    ] == brute_force_line_dedup(rows)
    index = LineIndex(spark, str(tmp_path), fanout=2)
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4), (0, 5, 5)]
    assert run_batch(1) == brute_force_line_dedup(rows)[10:20]
    with pytest.raises(ValueError, match="after a later one"):
        index.deduplicate(make_documents_df(spark, rows), -1)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_runs_are_merged_without_shuffle_or_sort(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    for batch_id in (0, 1):
        index.deduplicate(
            make_documents_df(
                spark,
                [(batch_id, generate_random_text(batch_id, 90).replace("a", "\n"))],
            ),
            batch_id,
        )
    with index._reading(index.runs()) as (older_df, newer_df):
        unseen_df = newer_df.join(older_df.hint("merge"), ["high", "low"], "left_anti")
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(100_000))
    mixed_text = f"{LINE}\n{OTHER}\n{LINE}"
    rows = [
        (None, mixed_text),
        (1, None),
        (2, ""),
        (3, f"{LINE}\n{LINE}"),
        (3, f"{LINE}\n{LINE}"),
        (4, LINE),
        (5, long_text),
    ]
    df = with_clashing_columns(
        make_documents_df(spark, [*rows, (6, f"{long_text}\nend")])
    )
    assert rows_of(
        deduplicate_lines(df).orderBy("doc_id"), "text", "n_lines", "n_dropped"
    ) == [
        (OTHER, 3, 2),
        (None, 1, 0),
        ("", 1, 0),
        *[(f"{LINE}\n{LINE}", 2, 0)] * 2,
        ("", 1, 1),
        (long_text, 100_000, 0),
        ("end", 100_001, 100_000),
    ]
    deduplicated_df = remove_duplicate_lines(df, n_batches=1)
    assert deduplicated_df.columns == df.columns
    lengths = rows_of(
        deduplicated_df.filter("key = 'my key'").orderBy("doc_id"),
        "doc_id",
        F.length("text"),
    )
    assert lengths == [
        (None, 17),
        (1, None),
        (2, 0),
        (3, 39),
        (3, 39),
        (5, len(long_text)),
        (6, 3),
    ]
    assert rows_of(deduplicate_lines(df.limit(0))) == []


def test_job_matches_sql_on_edge_case_lines(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        documents=make_documents_df(
            spark, [*generate_mixed_texts(40), (40, None), (41, "\n\n")]
        ),
    )
    assert_matches_sql(
        jobs.summarise_line_deduplication(spark, input_dir),
        sql.DEDUPLICATED_LINES_SQL,
        input_dir,
    )


def test_job_matches_sql_on_sample_data(spark, sample_folder):
    assert_matches_sql(
        jobs.summarise_line_deduplication(spark, sample_folder),
        sql.DEDUPLICATED_LINES_SQL,
        sample_folder,
    )
