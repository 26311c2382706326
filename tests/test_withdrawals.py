"""Test that withdrawn participants are deleted from all store tables and files and excluded from later releases."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from consensa.plans.inputs import Inputs
from consensa.release import publish_release
from consensa.sources.extracts import read_extract
from consensa.store import Store, database, loads
from consensa.store.refresh import refresh_resolved
from consensa.store.tables import PERSONAL_DATA_TABLES, REPORTS
from consensa.store.withdrawals import withdraw
from tests.builders import concepts, make_df, rows_of, write_tables

VISITS = [(pid, code, "2001-01-01") for pid in ("leaver", "stayer") for code in "AQ"]
RECORDS = [(1, "leaver", "A", True, "007"), (2, "leaver", "nowhere", True, "007")]


def read_personal_rows(store: Store) -> list[tuple]:
    return [
        row
        for table in PERSONAL_DATA_TABLES
        for row in rows_of(store.snapshot().read(table))
    ]


def find_files_containing_id(store: Store, who: str) -> list[Path]:
    files = Path(store.location.removeprefix("file:")).rglob("*.parquet")
    return [
        path for path in files if who in repr(pq.ParquetFile(path).read().to_pylist())
    ]


def test_withdrawal_is_atomic_and_idempotent(spark, store):
    def fail_on_reports_table(table: str) -> None:
        if table == REPORTS.name:
            raise InterruptedError

    loads.load_hospital_feed(store, make_df(spark, "apc", VISITS))
    loads.load_nested_records(store, make_df(spark, "participant_record", RECORDS))
    loads.load_ancestry(
        store,
        make_df(
            spark, "sample_stats", [("leaver", "SM1", 1.0), ("stayer", "SM2", 1.0)]
        ),
    )
    refresh_resolved(store)
    before = read_personal_rows(store)
    requests = make_df(spark, "withdrawal", [(1, "leaver"), (2, "stayer "), (3, None)])
    with pytest.raises(InterruptedError):
        withdraw(store, requests, progress=fail_on_reports_table)
    assert read_personal_rows(store) == before
    for _ in range(2):
        assert (
            withdraw(store, requests).left_to_erase
            == find_files_containing_id(store, "leaver")
            == []
        )
        assert read_personal_rows(store) == [
            row for row in before if "leaver" not in row
        ]


def test_withdrawal_returns_cleanup_sql_for_files_from_earlier_runs(
    spark, store, monkeypatch
):
    loads.load_hospital_feed(store, make_df(spark, "apc", VISITS))
    monkeypatch.setattr(database, "_OWN_LOADS", "load-of-a-later-run-")
    result = withdraw(store, make_df(spark, "withdrawal", [(1, "leaver")]))
    assert store.look_up("leaver") is None and find_files_containing_id(store, "leaver")
    for statement in result.left_to_erase:
        spark.sql(statement)
    assert (find_files_containing_id(store, "leaver"), store.look_up("stayer")) == (
        [],
        "A",
    )


def test_releases_exclude_withdrawn_participants_still_present_in_feeds(
    spark, store, tmp_path
):
    extract_path = str(tmp_path / "extract")

    def run_release(name: str, **extra_tables: list[tuple]) -> dict[str, str]:
        input_dir = write_tables(
            tmp_path / name,
            concept=concepts(),
            apc=VISITS,
            participant_record=RECORDS,
            **extra_tables
        )
        inputs = Inputs(spark, input_dir)
        changes = publish_release(
            store,
            inputs.read,
            inputs.taxonomy(),
            extract_path,
            str(tmp_path / "changes"),
        ).changes
        return dict(rows_of(changes.select("participant_id", "change")))

    assert run_release("first") == {"leaver": "joined", "stayer": "joined"}
    assert run_release("second", withdrawal=[(1, "leaver")]) == {
        "leaver": "withdrawn",
        "stayer": "same",
    }
    assert run_release("third", withdrawal=[(1, "leaver")]) == {"stayer": "same"}
    assert find_files_containing_id(store, "leaver") == []
    assert rows_of(read_extract(spark, extract_path).select("participant_id")) == [
        ("stayer",)
    ]
