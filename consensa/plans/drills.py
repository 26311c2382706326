"""Operational checks, run on a private copy of the store, that loads are atomic on a cluster's catalog and storage."""

import logging
import threading
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.concurrency import run_concurrently
from consensa.errors import ConsensaError
from consensa.plans.inputs import Inputs, retain_database
from consensa.scratch import materialise, path_exists
from consensa.store import Store, accounts, loads
from consensa.store.tables import CORE_OBJECTS, PARTICIPANTS, REPORTS

LOG = logging.getLogger(__name__)


class _SimulatedFailure(Exception):
    """Raised to abort a load partway through, simulating a cluster failure."""


def apc_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Abort an admissions load between the participant and report writes, then rerun it.

    Raises if the aborted load is visible to readers. Returns every stored participant with their report count.
    """

    def fail_after_participants(table_name: str) -> None:
        if table_name == PARTICIPANTS.name:
            raise _SimulatedFailure

    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("apc"))
    initial_snapshot = store.snapshot()
    with suppress(_SimulatedFailure):
        loads.load_hospital_feed(
            store, inputs.read("apc"), progress=fail_after_participants
        )
    if Store.open(spark, store.name).snapshot().loads != initial_snapshot.loads:
        raise ConsensaError("a load that was stopped half-way changed what readers see")
    return accounts.get_participants_with_counts(
        loads.load_hospital_feed(store, inputs.read("apc")).snapshot
    )


def concurrent_loads(
    spark: SparkSession, folder: str, reader: Callable[[Store], None] | None = None
) -> DataFrame:
    """Load admissions and nested records into one store concurrently while ``reader`` polls it.

    Returns every stored report, flagged if either load added it; the result matches running the loads sequentially.
    The default reader logs the store's totals.
    """
    inputs = Inputs(spark, folder)
    loads_done = threading.Event()
    store = retain_database(inputs.copy_store("apc", "participant_record"))

    def run_loads() -> None:
        try:
            run_concurrently(
                spark,
                lambda: loads.load_hospital_feed(store, inputs.read("apc")),
                lambda: loads.load_nested_records(
                    store, inputs.read("participant_record")
                ),
            )
        finally:
            loads_done.set()

    def poll_store() -> None:
        # Back off exponentially so that repeated scans do not slow down a long load.
        poll_interval = 0.25
        while not loads_done.wait(poll_interval):
            (reader or _log_totals)(store)
            poll_interval *= 2

    initial_version = store.snapshot().version
    run_concurrently(spark, run_loads, poll_store)
    return store.snapshot().read_marked(REPORTS, since=initial_version)


def store_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a store and drop it by name. Return each object's prior row count and whether it or any data remains."""
    store = Inputs(spark, folder).copy_store()
    inventory = materialise(store.inventory(), "inventory")
    Store.open(spark, store.name).drop()
    data_exists = path_exists(spark, store.location)
    remaining = [
        name
        for name in CORE_OBJECTS
        if data_exists or spark.catalog.tableExists(f"{store.name}.{name}")
    ]
    return inventory.select(
        "object_name",
        F.col("n_rows").alias("n_rows_before"),
        F.col("object_name").isin(remaining).alias("exists_after"),
    )


def _log_totals(store: Store) -> None:
    LOG.info(
        "%s holds %s",
        store.name,
        accounts.compute_totals(store.snapshot()).first().asDict(),
    )
