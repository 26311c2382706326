"""Load jobs that run against a scratch copy of the folder's store. Each returns the store's state after the load.

Invalid rows are quarantined, unless ``strict`` is set, in which case any invalid row fails the whole load.
"""

from pyspark.sql import DataFrame, SparkSession

from consensa import cli
from consensa.operators.screening import explode_entries
from consensa.plans.inputs import Inputs, retain_database, generate_scratch_name
from consensa.scratch import materialise, new_scratch_path
from consensa.store import accounts, loads, migration, quarantine
from consensa.store.deliveries import backfill_deliveries
from consensa.store.refresh import refresh_resolved
from consensa.store.tables import REPORTS
from consensa.store.withdrawals import withdraw


def apc_load(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Merge the admissions, quarantining invalid rows; return all stored reports with the new ones flagged."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("apc"))
    return loads.load_hospital_feed(
        store, inputs.read("apc"), strict=strict
    ).snapshot.read_marked(REPORTS)


def nested_record_load(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Merge the nested records, quarantining invalid ones; return all stored reports with the new ones flagged."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("participant_record"))
    load_result = loads.load_nested_records(
        store, inputs.read("participant_record"), strict=strict
    )
    return load_result.snapshot.read_marked(REPORTS)


def report_only_load(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Explode the nested records and load each entry as a report of an existing participant.

    Participants are not modified. Returns all stored reports with their participant's attributes and the new ones
    flagged.
    """
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("participant_record"))
    load_result = loads.load_reports(
        store, explode_entries(inputs.read("participant_record")), strict=strict
    )
    return accounts.get_reports_with_participants(load_result.snapshot)


def participant_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each record's group, flag and programme; return all stored participants with their upsert outcome."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("participant_record", reports=False))
    records_df = inputs.read("participant_record")
    return accounts.get_participant_outcomes(
        loads.upsert_participants(store, records_df).snapshot, records_df
    )


def all_feeds_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all five feeds in one commit; return the input, quarantined, inserted and stored counts per source."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("apc", "op", "ae", "registration"))
    return accounts.summarise_load_by_source(
        loads.load_records(store, inputs.records())
    )


def apc_delivery_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all admission deliveries, rejecting any with an invalid row; return each delivery's outcome."""
    inputs = Inputs(spark, folder)
    return backfill_deliveries(
        retain_database(inputs.copy_store("apc")), inputs.read("apc")
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the admissions and nested records; summarise quarantined rows by feed and reason for suppliers to fix."""
    inputs = Inputs(spark, folder)
    store = retain_database(
        inputs.copy_store(
            "apc", "participant_record", participants=False, reports=False
        )
    )
    loads.load_hospital_feed(store, inputs.read("apc"))
    return quarantine.summarise_quarantine(
        loads.load_nested_records(store, inputs.read("participant_record")).snapshot
    )


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the admissions, then reprocess quarantined rows with normalised codes; return the recovered reports."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("apc"))
    loads.load_hospital_feed(store, inputs.read("apc"))
    return (
        quarantine.load_repaired(store)
        .snapshot.read_marked(REPORTS)
        .filter("is_new")
        .drop("is_new")
    )


def best_ethnicity_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Save the resolved codes, merge the admissions, refresh the saved codes, and return those inserted or updated."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("apc", participants=False))
    refresh_resolved(store)
    loads.load_hospital_feed(store, inputs.read("apc"))
    return refresh_resolved(store)


def participant_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the admissions and nested records, then delete withdrawn participants; return the outcome for each ID."""
    inputs = Inputs(spark, folder)
    store = retain_database(
        inputs.copy_store("apc", "participant_record", ancestry=True)
    )
    requests_df = inputs.read("withdrawal")
    loads.load_hospital_feed(store, inputs.read("apc"))
    load_result = loads.load_nested_records(store, inputs.read("participant_record"))
    # Materialise the counts first, because the withdrawal deletes the files they are computed from.
    counts_before_df = materialise(
        accounts.count_rows_per_participant(load_result.snapshot), "holdings"
    )
    return accounts.get_withdrawal_outcomes(
        counts_before_df,
        requests_df,
        withdraw(store, requests_df).snapshot,
        store.resolved(),
    )


def store_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate to a new store with different concept keys; count the migrated rows and key violations per concept."""
    inputs = Inputs(spark, folder)
    concepts_df = inputs.whole_vocabulary()
    num_buckets = inputs.buckets_for("participant", REPORTS.name)
    store = retain_database(
        migration.migrate(
            concepts_df,
            inputs.read,
            generate_scratch_name(),
            new_scratch_path(spark, "store"),
            num_buckets,
        )
    )
    return migration.summarise_migration(store.snapshot(), concepts_df)


def create_load_resolve(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a store's full lifecycle through the CLI: create it, load admissions, write resolved codes and drop it."""
    store_name = generate_scratch_name()
    output = output or new_scratch_path(spark, "resolved")
    layout_args = [
        "--root",
        new_scratch_path(spark, "store"),
        "--buckets",
        str(Inputs(spark, folder).buckets_for("apc")),
    ]
    cli.run_command(
        spark, ["create", store_name, "--vocabulary-from", folder, *layout_args]
    )
    try:
        cli.run_command(spark, ["load", store_name, folder, "--quarantine"])
        cli.run_command(spark, ["resolve", store_name, output])
    finally:
        cli.run_command(spark, ["drop", store_name])
    return spark.read.parquet(output)
