"""Tests that loads are atomic and idempotent, and that they quarantine invalid rows."""

from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from consensa.errors import LoadRejectedError, VocabularyError
from consensa.operators.feeds import OUTPATIENTS
from consensa.operators.screening import EnrolmentDefaults
from consensa.operators.vocabulary import create_concepts_df
from consensa.plans.inputs import dropping, generate_scratch_name
from consensa.store import Store, accounts, loads, quarantine
from consensa.store.deliveries import backfill_deliveries
from consensa.store.refresh import refresh_resolved
from consensa.store.tables import PARTICIPANTS, QUARANTINE, REPORTS, RESOLVED
from tests.builders import DELIVERED_AT, make_df, rows_of

VALID_ROWS = [
    ("1", "A", "2001-01-01"),
    ("1", "A", "2001-01-01 09:00"),
    ("2", "99", "1900-01-01"),
]
SKIPPED_ROWS = [("3", None, "junk"), ("3", "7", "2001-01-01"), (None, "Q", None)]
INVALID_ROWS = [
    (None, "A", "2001-01-01", 1, "PV1", DELIVERED_AT, "null_participant"),
    ("4", "a", "2001-01-01", 2, None, None, "unknown_code"),
    ("4", "A", "2017-02-30", None, 'a "b"', DELIVERED_AT, "bad_date"),
]


def read_store_contents(store: Store) -> list[list[tuple]]:
    return [
        rows_of(store.snapshot().read(table))
        for table in (PARTICIPANTS, REPORTS, QUARANTINE)
    ]


def test_load_is_atomic_and_idempotent(spark, store):
    def interrupt_load(table_name: str) -> None:
        if table_name == PARTICIPANTS.name:
            raise InterruptedError

    df = make_df(spark, "apc", VALID_ROWS + SKIPPED_ROWS + INVALID_ROWS * 2)
    with pytest.raises(InterruptedError):
        loads.load_hospital_feed(store, df, progress=interrupt_load)
    assert read_store_contents(store) == [[], [], []]
    assert (len(store.unused_loads(PARTICIPANTS)), store.unused_loads(REPORTS)) == (
        1,
        [],
    )

    result = loads.load_hospital_feed(store, df)
    participants, reports, quarantined = read_store_contents(store)
    assert (result.n_accepted(), result.n_quarantined()) == (3, 6)
    assert participants == [
        ("1", "g-100k_ca", True, "p-100k"),
        ("2", "g-100k_ca", True, "p-100k"),
    ]
    assert reports == [
        ("1", "e-A", "s-hes_apc", date(2001, 1, 1)),
        ("2", "e-99", "s-hes_apc", date(1900, 1, 1)),
    ]
    assert rows_of(quarantine.read_quarantined_rows(result.snapshot, "apc")) == sorted(
        INVALID_ROWS, key=repr
    )

    loads.load_hospital_feed(store, df)
    assert read_store_contents(store) == [participants, reports, quarantined]


def test_retried_tasks_count_and_store_each_row_once(spark, store):
    @F.udf("boolean")
    def fail_first_attempt() -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("an executor failure that is made up for the test")
        return True

    df = make_df(spark, "apc", VALID_ROWS + INVALID_ROWS).filter(fail_first_attempt())
    result = loads.load_hospital_feed(store, df)
    assert (result.n_accepted(), result.n_quarantined()) == (3, 3)
    assert [len(table) for table in read_store_contents(store)] == [2, 2, 3]


def test_strict_load_writes_nothing_if_any_row_is_invalid(spark, store):
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.load_hospital_feed(
            store,
            make_df(spark, "apc", VALID_ROWS + INVALID_ROWS + INVALID_ROWS[:1]),
            strict=True,
        )
    assert exc_info.value.reasons == {
        "null_participant": 2,
        "unknown_code": 1,
        "bad_date": 1,
    }
    null_entry_df = make_df(
        spark, "participant_record", [(1, "1", "A", True, "100k", [None])]
    )
    with pytest.raises(LoadRejectedError):
        loads.load_nested_records(store, null_entry_df, strict=True)
    assert (store.snapshot().version, store.unused_loads(PARTICIPANTS)) == (1, [])
    result = loads.load_hospital_feed(
        store, make_df(spark, "op", VALID_ROWS + SKIPPED_ROWS), OUTPATIENTS, strict=True
    )
    assert {row.source_cid for row in result.snapshot.read(REPORTS).collect()} == {
        "s-hes_op"
    }


def test_load_fails_if_vocabulary_lacks_required_codes(spark, store):
    with pytest.raises(VocabularyError, match="group elsewhere"):
        loads.load_hospital_feed(
            store,
            make_df(spark, "apc", VALID_ROWS),
            enrolment=EnrolmentDefaults(group="elsewhere"),
        )
    with dropping(
        Store.create(
            spark,
            generate_scratch_name(),
            concepts=create_concepts_df(spark, [("A", "group", None)]),
        )
    ) as minimal_store:
        with pytest.raises(VocabularyError, match="any code of programme"):
            loads.load_nested_records(
                minimal_store, make_df(spark, "participant_record", [])
            )
        assert minimal_store.snapshot().version == store.snapshot().version == 1


def test_participant_is_upserted_from_latest_valid_record(spark, store):
    records = [
        (1, "1", "100k_ca", True, "100k", [("B", "dams", "2001-01-01")] * 2),
        (2, "1", "A", None, "007", None),
        (
            3,
            "1",
            "100k_ca",
            True,
            "100k",
            [("A", "dams", "2002-01-01"), ("A", "nowhere", "2002-01-01")],
        ),
    ]
    for _ in range(2):
        loads.load_nested_records(store, make_df(spark, "participant_record", records))
        participants, reports, quarantined = read_store_contents(store)
        assert participants == [("1", "g-A", False, "p-007")]
        assert reports == [("1", "e-B", "s-dams", date(2001, 1, 1))]
        assert [row[:2] for row in quarantined] == [
            ("participant_record", "unknown_source")
        ]


def test_backfill_attributes_each_report_to_first_accepted_delivery(spark, store):
    january, february, march = (datetime(2020, month, 5) for month in (1, 2, 3))
    deliveries = [
        ("A", january),
        ("Q", january),
        ("A", None),
        ("A", march),
        ("A", february),
        ("B", None),
    ]
    df = make_df(
        spark,
        "apc",
        [
            ("1", code, "2001-01-01", None, None, delivered_at)
            for code, delivered_at in deliveries
        ],
    )
    expected = {
        (january, 2, 1, False, 0),
        (february, 1, 0, True, 1),
        (march, 1, 0, True, 0),
        (None, 2, 0, True, 1),
    }
    for _ in range(2):
        assert rows_of(backfill_deliveries(store, df)) == sorted(expected, key=repr)
        assert [len(table) for table in read_store_contents(store)] == [1, 2, 0]


def test_ancestry_load_overwrites_previous_rows(spark, store):
    loads.load_hospital_feed(store, make_df(spark, "apc", VALID_ROWS))
    sample = ("1", "SM1", 0.123456789012345, None, float("nan"), 1.5, 0.0)
    loads.load_ancestry(store, make_df(spark, "sample_stats", [("2", *sample[1:])]))
    result = loads.load_ancestry(
        store,
        make_df(spark, "sample_stats", [sample, sample, ("stranger", *sample[1:])]),
    )
    accepted_rows = [("1", "african", 0.123456789012345), ("1", "american", 0.0)]
    assert rows_of(accounts.get_stored_ancestry(result.snapshot)) == sorted(
        accepted_rows * 2
    )
    counts_by_reason = {reason: n for (_, reason), n in result.n_rows.items()}
    assert counts_by_reason == {
        None: 4,
        "missing_value": 4,
        "out_of_range": 2,
        "unknown_participant": 5,
    }
    assert store.vocabulary().system("ancestry").count() == 5


def test_refresh_publishes_only_changed_rows(spark, store):
    loads.load_hospital_feed(store, make_df(spark, "apc", VALID_ROWS))
    assert rows_of(refresh_resolved(store)) == [("1", None, "A"), ("2", None, "99")]
    late_rows = [
        ("1", "B", "1990-01-01"),
        ("1", "B", "1990-01-02"),
        ("2", "Z", "2020-01-01"),
        ("5", "S", "2020-01-01"),
    ]
    loads.load_hospital_feed(store, make_df(spark, "apc", late_rows))
    store.compact(REPORTS)
    assert rows_of(refresh_resolved(store)) == [("1", "A", "B"), ("5", None, "S")]
    assert rows_of(refresh_resolved(store)) == []
    assert rows_of(store.snapshot().read(RESOLVED)) == rows_of(store.resolved())


def test_load_reports_does_not_modify_participants(spark, store):
    enrolled_df = make_df(spark, "participant_record", [(1, "1", "A", False, "007")])
    before = loads.load_nested_records(store, enrolled_df).snapshot
    rows = [
        (participant_id, "B", source, date(2001, 1, 1))
        for participant_id in ("1", "1", "stranger")
        for source in ("clinic", "nowhere")
    ]
    reports_df = make_df(spark, REPORTS.name, rows).toDF(
        "participant_id", "ethnicity_code", "source", "source_date"
    )
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.load_reports(store, reports_df, strict=True)
    assert exc_info.value.reasons == {"unknown_participant": 2, "unknown_source": 2}
    first, second = (loads.load_reports(store, reports_df).snapshot for _ in range(2))
    assert rows_of(second.read(REPORTS)) == [("1", "e-B", "s-clinic", date(2001, 1, 1))]
    assert (
        second.loads == first.loads
        and second.loads[PARTICIPANTS.name] == before.loads[PARTICIPANTS.name]
    )


def test_rejects_duplicate_ids_without_sequence_number(spark, store):
    records = [
        (None, "1", "A", True, "007", None),
        (None, "2", "A", True, "007", [None]),
        (7, "1", "A", True, "007"),
    ]
    with pytest.raises(LoadRejectedError, match="2 repeated_id_without_sequence"):
        loads.load_nested_records(store, make_df(spark, "participant_record", records))
    result = loads.load_nested_records(
        store, make_df(spark, "participant_record", records[:2])
    )
    assert (result.n_accepted(), result.n_quarantined()) == (1, 1)
