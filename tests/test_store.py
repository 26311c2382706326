"""Test the store lifecycle: creation, vocabulary, atomic commits, concurrent loads, compaction and dropping."""

import math
import threading
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from consensa.concurrency import run_concurrently
from consensa.errors import (
    ConcurrentLoadError,
    ConsensaError,
    StoreExistsError,
    StoreNotFoundError,
    VocabularyError,
)
from consensa.operators import joins
from consensa.operators.vocabulary import create_concepts_df
from consensa.plans import sql
from consensa.plans.inputs import Inputs, dropping, generate_scratch_name
from consensa.scratch import path_exists
from consensa.store import Store
from consensa.store.database import Database, Load
from consensa.store.tables import CONCEPTS, PARTICIPANTS, QUARANTINE, REPORTS
from tests.builders import generate_edge_case_tables, concepts, make_df, rows_of
from tests.comparison import assert_matches_sql


def put(load: Load, who: str, in_ngrl: bool | None = True) -> None:
    spark = load.base.database.spark
    load.upsert(
        PARTICIPANTS, make_df(spark, "participant", [(who, None, in_ngrl, "p-100k")])
    )
    load.insert(
        REPORTS,
        make_df(
            spark, "reported_ethnicity", [(who, "e-A", "s-dams", date(2001, 1, 1))]
        ),
    )


def read_via_catalog(store: Store) -> tuple[list, int]:
    """Return the participant rows and report count visible through the catalog."""
    participants = store.spark.sql(f"SELECT id, in_ngrl FROM {store.name}.participant")
    return (
        rows_of(participants),
        store.spark.table(f"{store.name}.reported_ethnicity").count(),
    )


def test_create_rejects_existing_store_and_drop_removes_only_its_data(
    spark, store, tmp_path
):
    (tmp_path / "neighbour.txt").write_text("not the store's")
    created = Store.create(spark, "short_lived", str(tmp_path))
    assert created.vocabulary().system("reported_ethnicity_code").count() == 19
    created.apply("one", lambda load: put(load, "1"))
    with pytest.raises(StoreExistsError):
        Store.create(spark, "short_lived", str(tmp_path))
    assert read_via_catalog(Store.open(spark, "short_lived")) == ([("1", True)], 1)

    Store.open(spark, "short_lived").drop()
    assert not path_exists(spark, created.location)
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour.txt"]
    assert store.vocabulary().concepts.count() == len(concepts())
    with pytest.raises(StoreNotFoundError):
        Store.open(spark, "short_lived")
    with dropping(Store.create(spark, "short_lived", str(tmp_path))) as recreated:
        assert read_via_catalog(recreated) == ([], 0)


def test_open_rejects_non_store_database_and_invalid_name(spark):
    with pytest.raises(StoreNotFoundError):
        Store.open(spark, "default")
    with pytest.raises(ValueError, match="letters"):
        Store.open(spark, "x; DROP DATABASE default")


@pytest.mark.parametrize(
    "second", [("A", "system", "again"), (None, "system", None), ("B", None, None)]
)
def test_invalid_vocabulary_aborts_store_creation(spark, second):
    name = generate_scratch_name()
    with pytest.raises(VocabularyError):
        Store.create(
            spark,
            name,
            concepts=create_concepts_df(spark, [("A", "system", None), second]),
        )
    assert not spark.catalog.databaseExists(name)


def test_add_concept_rejects_duplicates(store):
    snapshot = store.add_concept("A", "test")
    with pytest.raises(VocabularyError, match="twice"):
        store.add_concept("A", "test", "again")
    assert store.snapshot().version == snapshot.version
    [(uid, *concept)] = set(rows_of(snapshot.read(CONCEPTS))) - {
        row[:4] for row in concepts()
    }
    assert (len(uid), concept) == (36, ["A", "test", None])


def test_vocabulary_can_exceed_broadcast_limit(spark, store, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1024**2)
    concepts_df = spark.range(110_000).selectExpr(
        "string(id) AS concept_code", "'many' AS codesystem", "'' AS description"
    )
    assert store.add_concepts(concepts_df).read(CONCEPTS).count() == 110_000 + len(
        concepts()
    )
    store.apply("one", lambda load: put(load, "1"))
    assert store.look_up("1") == "A"
    assert (
        "BROADCAST"
        not in spark.sql(
            f"SHOW CREATE TABLE {store.name}.vw_participant_ethnicity"
        ).first()[0]
    )


def test_create_rejects_local_warehouse_directory_on_cluster():
    settings = {"spark.sql.warehouse.dir": "file:/home/analyst/spark-warehouse"}
    with pytest.raises(ConsensaError, match="every executor"):
        Database.create(
            SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=settings),
            "study",
        )


def test_copied_store_view_and_constraint_checks_match_sql(spark, awkward_folder):
    with dropping(Inputs(spark, awkward_folder).copy_store(ancestry=True)) as store:
        assert_matches_sql(
            store.resolved(), sql.load_statement("best_ethnicity"), awkward_folder
        )
        # Proportions are stored as decimals, so NaN values become null when copied.
        n_nans = sum(
            math.isnan(prop)
            for _, _, prop in generate_edge_case_tables()["predicted_ancestry"]
        )
        n_rows_expr = f"n_rows + if(column_names = 'prop', {n_nans}, 0) AS n_rows"
        expected_sql = f"SELECT * REPLACE ({n_rows_expr}) FROM ({sql.load_statement('store_constraint_check')})"
        assert_matches_sql(store.check(), expected_sql, awkward_folder)


def test_staged_changes_are_visible_only_after_commit(spark, store):
    other_reader = Store.open(spark.newSession(), store.name)
    before = store.snapshot()
    load = Load(before, "slow")
    put(load, "o'x")
    assert read_via_catalog(store) == read_via_catalog(other_reader) == ([], 0)
    assert (store.look_up("o'x"), len(store.unused_loads(REPORTS))) == (None, 1)
    load.commit()
    assert (
        read_via_catalog(store)
        == read_via_catalog(other_reader)
        == ([("o'x", True)], 1)
    )
    assert (store.look_up("o'x"), store.unused_loads(REPORTS)) == ("A", [])
    assert before.read(REPORTS).isEmpty()


def test_conflicting_load_retries_on_latest_snapshot(store):
    stale_load = Load(store.snapshot(), "stale")
    base_versions = []
    put(stale_load, "2")

    def stage(load: Load) -> None:
        base_versions.append(load.base.version)
        put(load, "1", in_ngrl=None)
        if len(base_versions) == 1:
            store.apply("rival", lambda concurrent_load: put(concurrent_load, "1"))

    store.apply("overtaken", stage)
    assert base_versions == [1, 2]
    assert read_via_catalog(store) == ([("1", None)], 1)
    assert [row.label for row in store.history().orderBy("version").collect()] == [
        "creation",
        "rival",
        "overtaken",
    ]
    with pytest.raises(ConcurrentLoadError):
        stale_load.commit()
    stale_load.discard()
    assert store.unused_loads(PARTICIPANTS) == []


def test_loads_of_different_tables_do_not_conflict(store):
    pending_load = Load(store.snapshot(), "slow")
    put(pending_load, "1")
    store.add_concept("new", "test")
    after = pending_load.commit()
    assert (after.version, after) == (3, Store.open(store.spark, store.name).snapshot())
    assert after.read(CONCEPTS).count() == len(concepts()) + 1
    assert [row.is_new for row in after.read_marked(REPORTS).collect()] == [True]


def test_concurrent_loads_all_commit(spark, store):
    run_concurrently(
        spark,
        *[
            lambda who=pid: store.apply(who, lambda load: put(load, who))
            for pid in "123"
        ],
    )
    assert read_via_catalog(store) == ([("1", True), ("2", True), ("3", True)], 3)


def test_query_across_views_never_sees_partial_commit(spark, store):
    finished = threading.Event()
    counts_sql = f"SELECT (SELECT count(*) FROM {store.name}.participant), count(*) FROM {store.name}.reported_ethnicity"

    def write() -> None:
        try:
            for pid in "123456":
                store.apply(pid, partial(put, who=pid))
        finally:
            finished.set()

    def read() -> set[tuple]:
        return {
            tuple(spark.sql(counts_sql).first()) for _ in iter(finished.is_set, True)
        }

    _, counts = run_concurrently(spark, write, read)
    assert len(counts) > 1 and all(
        n_participants == n_reports for n_participants, n_reports in counts
    )


def test_noop_load_increments_version_without_adding_loads(store):
    first, second = (store.apply("same", partial(put, who="1")) for _ in range(2))
    assert (second.version, second.loads) == (first.version + 1, first.loads)


def test_ensure_table_is_safe_to_call_concurrently(spark, store):
    run_concurrently(spark, *[lambda: store.ensure(QUARANTINE)] * 6)
    assert spark.table(f"{store.name}.quarantine").columns == QUARANTINE.columns


def test_commit_is_idempotent(store):
    load = Load(store.snapshot(), "resent")
    put(load, "1")
    assert load.commit() == load.commit()
    assert read_via_catalog(store) == ([("1", True)], 1)


def test_compaction_preserves_rows_and_earlier_versions(store):
    first = store.apply("first", lambda load: put(load, "1"))
    store.apply("second", lambda load: put(load, "1", in_ngrl=False))
    store.apply("third", lambda load: put(load, "2"))
    compacted = store.compact(PARTICIPANTS, REPORTS)
    assert [len(compacted.loads[table.name]) for table in (PARTICIPANTS, REPORTS)] == [
        1,
        1,
    ]
    assert read_via_catalog(store) == ([("1", False), ("2", True)], 2)
    assert rows_of(store.snapshot(first.version).read(PARTICIPANTS)) == [
        ("1", None, True, "p-100k")
    ]
