"""Test that streaming jobs match batch results after incremental input, restarts and micro-batch replay."""

from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from consensa.plans import sql
from consensa.plans.inputs import Inputs, dropping, generate_scratch_name
from consensa.sources.tables import Tables
from consensa.store import accounts, loads, quarantine
from consensa.store.database import Database
from consensa.store.tables import (
    CONFLICT_ALERTS,
    CURRENT_CODES,
    MONTHLY_COUNTS,
    PARTICIPANTS,
)
from consensa.streaming import jobs
from consensa.streaming.runner import Runner
from tests.builders import (
    make_arrow_table,
    generate_edge_case_tables,
    concepts,
    make_df,
    rows_of,
)
from tests.comparison import assert_matches_sql, query


def run_stream_with_restart(
    spark, start_query: Callable[..., StreamingQuery], target, folder: Path
) -> None:
    """Write the edge-case tables in two halves, later rows first, and run a new streaming query after each.

    Deleting the first query's commit log simulates a crash just after writing, so the second query replays its batch.
    """
    for half in (1, 0):
        for name, rows in generate_edge_case_tables().items():
            midpoint = len(rows) // 2
            (folder / f"{name}.parquet").mkdir(exist_ok=True)
            part = make_arrow_table(name, rows[midpoint:] if half else rows[:midpoint])
            pq.write_table(part, folder / f"{name}.parquet" / f"{half}.parquet")
        stream_query = start_query(
            Tables(spark, str(folder)),
            target,
            Runner(str(folder / "checkpoint"), partitions=2),
        )
        stream_query.awaitTermination()
        if half:
            for commit_file in (folder / "checkpoint" / "commits").iterdir():
                commit_file.unlink()
    assert [progress.batchId for progress in stream_query.recentProgress] == [0, 1]


def test_hospital_feed_stream_matches_batch(spark, awkward_folder, tmp_path):
    with dropping(Inputs(spark, awkward_folder).copy_store()) as store:
        run_stream_with_restart(spark, jobs.load_hospital_feed, store, tmp_path)
        participants = accounts.get_participants_with_counts(store.snapshot())
        assert_matches_sql(
            participants, sql.load_statement("apc_load_restart"), awkward_folder
        )
        quarantine_sql = "-- uses: quarantine_summary\nSELECT * FROM quarantine_summary WHERE feed = 'apc'"
        summary = quarantine.summarise_quarantine(store.snapshot())
        assert sorted(summary.collect()) == sorted(
            query(quarantine_sql, awkward_folder)
        )


def test_nested_record_stream_matches_batch(spark, awkward_folder, tmp_path):
    with dropping(Inputs(spark, awkward_folder).copy_store()) as store:
        run_stream_with_restart(spark, jobs.load_nested_records, store, tmp_path)
        participants = accounts.get_participants_with_counts(store.snapshot())
        assert_matches_sql(
            participants,
            sql.load_statement("stream_nested_record_load"),
            awkward_folder,
        )


@pytest.mark.parametrize(
    ("start", "table", "statement"),
    [
        (jobs.keep_current_codes, CURRENT_CODES, "stream_best_ethnicity"),
        (jobs.keep_monthly_counts, MONTHLY_COUNTS, "stream_monthly_code_counts"),
        (jobs.keep_conflict_alerts, CONFLICT_ALERTS, "stream_conflict_alerts"),
    ],
)
def test_live_tables_match_batch(
    spark, awkward_folder, tmp_path, start, table, statement
):
    with dropping(
        Database.create(spark, generate_scratch_name(), buckets=2)
    ) as database:
        run_stream_with_restart(spark, start, database, tmp_path)
        assert_matches_sql(
            spark.table(f"{database.name}.{table.name}"),
            sql.load_statement(statement),
            awkward_folder,
        )


@pytest.mark.parametrize(
    ("start", "statement"),
    [
        (jobs.append_observations, "stream_distinct_observations"),
        (jobs.append_registrations, "stream_registration_records"),
    ],
)
def test_append_streams_match_batch(spark, awkward_folder, tmp_path, start, statement):
    original_conf = dict(spark.conf.getAll)
    output_path = str(tmp_path / "output")
    run_stream_with_restart(spark, start, output_path, tmp_path)
    assert_matches_sql(
        spark.read.parquet(output_path), sql.load_statement(statement), awkward_folder
    )
    assert spark.conf.getAll == original_conf


def write_delivery_file(
    folder: Path,
    table_name: str,
    file_stem: str,
    rows: list[tuple],
    without: Sequence[str] = (),
) -> None:
    (folder / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows).drop_columns(without),
        folder / f"{table_name}.parquet" / f"{file_stem}.parquet",
    )


@pytest.mark.parametrize(
    ("start", "name", "column"),
    [
        (jobs.load_hospital_feed, "apc", "ethnos"),
        (jobs.load_nested_records, "participant_record", "in_ngrl"),
        (jobs.load_nested_records, "participant_record", "reported_ethnicities"),
        (jobs.keep_current_codes, "reported_ethnicity", "source_date"),
        (jobs.append_observations, "op", "participant_id"),
        (jobs.append_registrations, "event_detail", "event_date"),
        (jobs.append_registrations, "registration", "subject_id"),
    ],
)
def test_stream_fails_on_file_missing_required_column(
    spark, store, tmp_path, start, name, column
):
    for table, rows in generate_edge_case_tables().items():
        write_delivery_file(tmp_path, table, "a sound one", rows)
    write_delivery_file(
        tmp_path,
        name,
        "the faulty one",
        generate_edge_case_tables()[name],
        without=[column],
    )
    target = str(tmp_path / "output") if start.__name__.startswith("append") else store
    with pytest.raises(StreamingQueryException, match=f"lacks the columns {column}"):
        start(
            Tables(spark, str(tmp_path)),
            target,
            Runner(str(tmp_path / "progress"), partitions=1),
        ).awaitTermination()
    assert (
        store.snapshot().version,
        list((tmp_path / "progress" / "commits").iterdir()),
    ) == (1, [])


def test_late_streamed_record_does_not_overwrite_newer_batch_record(
    spark, store, tmp_path
):
    loads.load_nested_records(
        store, make_df(spark, "participant_record", [(10, "1", "A", True, "100k")])
    )
    write_delivery_file(
        tmp_path, "participant_record", "late", [(5, "1", "100k_ca", None, "007")]
    )
    jobs.load_nested_records(
        Tables(spark, str(tmp_path)), store, Runner(str(tmp_path / "progress"))
    ).awaitTermination()
    assert rows_of(store.snapshot().read(PARTICIPANTS)) == [
        ("1", "g-A", True, "p-100k")
    ]


def test_live_table_load_count_stays_bounded_over_many_batches(spark, tmp_path):
    write_delivery_file(tmp_path, "concept", "all", concepts())
    for n in range(50):
        report = (
            str(n % 20),
            "e-A" if n < 20 else "e-B",
            "s-dams",
            date(2000 + n, 1, 1),
        )
        write_delivery_file(tmp_path, "reported_ethnicity", str(n), [report])
    runner = Runner(str(tmp_path / "progress"), partitions=1, most_loads=10)
    with dropping(
        Database.create(spark, generate_scratch_name(), buckets=1)
    ) as database:
        jobs.keep_current_codes(
            Tables(spark, str(tmp_path), bytes_per_batch=1), database, runner
        ).awaitTermination()
        load_counts = [
            len(row.loads[CURRENT_CODES.name]) for row in database.history().collect()
        ]
        assert len(load_counts) > 50 and max(load_counts) == 11
        current_df = Database.open(spark, database.name).snapshot().read(CURRENT_CODES)
        assert dict(rows_of(current_df)) == {str(n): "B" for n in range(20)}
