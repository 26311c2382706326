"""Streaming jobs that run from a new checkpoint until all input in the folder is processed. Each returns its output.

To stop and resume a job, start it with a persistent checkpoint from ``consensa.streaming.jobs`` or the ``stream``
command.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from consensa.plans.inputs import Inputs, retain_database, generate_scratch_name
from consensa.scratch import new_scratch_path
from consensa.store import accounts
from consensa.store.database import Database, Table
from consensa.store.tables import (
    CONFLICT_ALERTS,
    CURRENT_CODES,
    MONTHLY_COUNTS,
    REPORTS,
)
from consensa.streaming import jobs
from consensa.streaming.runner import Runner

# State for the monthly counts grows only with the number of months, not with data volume.
_MAX_COUNT_PARTITIONS = 64


def stream_apc_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge admissions into a copy of the store as they arrive, and return all stored reports."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("apc"))
    jobs.load_hospital_feed(inputs, store, _create_runner(spark)).awaitTermination()
    return store.snapshot().read(REPORTS)


def stream_nested_record_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge nested records into a copy of the store as they arrive, and return all participants with report counts."""
    inputs = Inputs(spark, folder)
    store = retain_database(inputs.copy_store("participant_record"))
    jobs.load_nested_records(inputs, store, _create_runner(spark)).awaitTermination()
    return accounts.get_participants_with_counts(store.snapshot())


def stream_best_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    """Update each participant's resolved code as reports arrive, including out-of-order ones."""
    inputs = Inputs(spark, folder)
    return _run_stream_to_table(
        inputs,
        jobs.keep_current_codes,
        CURRENT_CODES,
        inputs.partitions_for(REPORTS.name),
    )


def stream_monthly_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly record counts by super-category across the three hospital feeds, including late data."""
    inputs = Inputs(spark, folder)
    partitions = min(inputs.partitions_for("ae"), _MAX_COUNT_PARTITIONS)
    return _run_stream_to_table(
        inputs, jobs.keep_monthly_counts, MONTHLY_COUNTS, partitions
    )


def stream_conflict_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each participant as soon as the hospital feeds contain two distinct usable codes for them."""
    inputs = Inputs(spark, folder)
    return _run_stream_to_table(
        inputs, jobs.keep_conflict_alerts, CONFLICT_ALERTS, inputs.partitions_for("apc")
    )


def stream_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each valid outpatient observation exactly once, even if a duplicate arrives years later."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "observations")
    jobs.append_observations(
        inputs, output_path, _create_runner(spark, inputs.partitions_for("op"))
    ).awaitTermination()
    return spark.read.schema(
        "participant_id string, ethnicity_code string, source_date date"
    ).parquet(output_path)


def stream_registration_records(
    spark: SparkSession, folder: str, salts: int = jobs.LINK_SALTS
) -> DataFrame:
    """Join the four registry streams, in any arrival order, and write each dated registration once it is complete."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "registrations")
    partitions = inputs.partitions_for("registration", "event_detail")
    jobs.append_registrations(
        inputs, output_path, _create_runner(spark, partitions), salts
    ).awaitTermination()
    schema = (
        "participant_id string, ethnicity_id string, source_date date, source string"
    )
    return spark.read.schema(schema).parquet(output_path)


def _create_runner(spark: SparkSession, partitions: int | None = None) -> Runner:
    return Runner(new_scratch_path(spark, "stream-checkpoint"), partitions=partitions)


def _run_stream_to_table(
    inputs: Inputs,
    start: Callable[[Inputs, Database, Runner], StreamingQuery],
    table: Table,
    partitions: int,
) -> DataFrame:
    spark = inputs.spark
    database = retain_database(
        Database.create(
            spark, generate_scratch_name(), new_scratch_path(spark, "live"), partitions
        )
    )
    start(inputs, database, _create_runner(spark, partitions)).awaitTermination()
    return database.snapshot().read(table)
