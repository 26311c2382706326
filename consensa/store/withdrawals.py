"""Delete withdrawn participants and all of their data from a store."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from consensa.concurrency import run_concurrently
from consensa.operators.joins import anti_join_values
from consensa.scratch import materialise
from consensa.store.database import Load, ProgressCallback, Snapshot, Table
from consensa.store.store import Store
from consensa.store.tables import PERSONAL_DATA_TABLES, get_participant_id_column


@dataclass(frozen=True)
class WithdrawalResult:
    """The snapshot after a withdrawal, and the SQL statements that purge the files written by earlier runs."""

    snapshot: Snapshot
    left_to_erase: Sequence[str]


def get_requested_ids(requests_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``participant_id`` values, materialised so that Spark knows their size."""
    return materialise(
        requests_df.select("participant_id").dropna().distinct(), "withdrawn"
    )


def withdraw(
    store: Store, requests_df: DataFrame, progress: ProgressCallback | None = None
) -> WithdrawalResult:
    """Delete all rows for any number of requested ids from all tables in one commit. Ids are matched exactly.

    The tables are fully rewritten without those rows, which also compacts them, so batch requests and run this
    infrequently. The operation is atomic, and an interrupted run is safe to retry.

    The replaced files still contain the deleted rows. Files written by this process are purged immediately. The package
    never deletes files from earlier runs, so the withdrawal is only complete once the statements in ``left_to_erase``
    have been run.
    """
    withdrawn_ids_df = get_requested_ids(requests_df)
    rewritten_tables = []

    def stage(load: Load) -> None:
        def rewrite_table(table: Table) -> None:
            load.replace(
                table,
                anti_join_values(
                    load.base.read(table),
                    get_participant_id_column(table),
                    withdrawn_ids_df,
                ),
            )

        rewritten_tables[:] = [
            table for table in PERSONAL_DATA_TABLES if store.has(table)
        ]
        run_concurrently(
            store.spark, *[partial(rewrite_table, table) for table in rewritten_tables]
        )

    snapshot = store.apply("withdrawal", stage, progress)
    return WithdrawalResult(
        snapshot,
        [
            statement
            for table in rewritten_tables
            for statement in store.erase_replaced(table, snapshot)
        ],
    )
