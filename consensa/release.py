"""Research release pipeline: apply withdrawals, update the store, republish the extract and list the changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators.cohorts import build_research_extract
from consensa.operators.feeds import TableReader, read_all_records
from consensa.operators.joins import anti_join_values
from consensa.operators.resolve import resolve
from consensa.operators.vocabulary import Vocabulary
from consensa.scratch import materialised, path_exists
from consensa.session import small_tasks
from consensa.sources.extracts import publish_extract, read_extract
from consensa.sources.folders import replace_folder
from consensa.store import Store, loads
from consensa.store.database import Snapshot
from consensa.store.tables import CONCEPTS, PARTICIPANTS, REPORTS
from consensa.store.withdrawals import get_requested_ids, withdraw


@dataclass(frozen=True)
class ReleaseResult:
    """A release's ``changes``, and the locations that hold withdrawn participants until an admin deletes them."""

    changes: DataFrame
    superseded_extract: str | None
    left_to_erase: Sequence[str]


def publish_release(
    store: Store, table: TableReader, taxonomy_df: DataFrame, extract: str, changes: str
) -> ReleaseResult:
    """Load the five feeds and then the nested records, and overwrite the ``extract`` and ``changes`` folders.

    Participants in the ``withdrawal`` table are deleted from the store first and filtered out of both loads, so their
    rows cannot re-enter the store or its quarantine. The extract is replaced last, so a failed run leaves the previous
    extract in place and is safe to retry.
    """
    spark = store.spark
    withdrawn_df = get_requested_ids(table("withdrawal"))
    with small_tasks(spark):
        left_to_erase = withdraw(store, withdrawn_df).left_to_erase
        loads.load_records(
            store,
            anti_join_values(read_all_records(table), "participant_id", withdrawn_df),
        )
        load_result = loads.load_nested_records(
            store, anti_join_values(table("participant_record"), "id", withdrawn_df)
        )
        with materialised(
            build_extract(load_result.snapshot, taxonomy_df), "extract"
        ) as extract_df:
            previous_df = (
                read_extract(spark, extract)
                if path_exists(spark, f"{extract}/_SUCCESS")
                else extract_df.limit(0)
            )
            replace_folder(
                spark,
                changes,
                compare_extracts(previous_df, extract_df, withdrawn_df).write.parquet,
            )
            superseded_path = publish_extract(extract_df, extract, split_by="programme")
    return ReleaseResult(spark.read.parquet(changes), superseded_path, left_to_erase)


def build_extract(snapshot: Snapshot, taxonomy_df: DataFrame) -> DataFrame:
    """Build the research extract from a store snapshot."""
    vocabulary = Vocabulary(snapshot.read(CONCEPTS))
    resolved_df = resolve(vocabulary.decode_reports(snapshot.read(REPORTS)))
    return build_research_extract(
        snapshot.read(PARTICIPANTS), resolved_df, vocabulary, taxonomy_df
    )


def compare_extracts(
    old_df: DataFrame, new_df: DataFrame, withdrawn_df: DataFrame
) -> DataFrame:
    """Diff two extracts, returning each participant's ``change``, old and new codes, and new group and programme."""

    def select_for_diff(df: DataFrame, prefix: str) -> DataFrame:
        enrolment = F.struct("group_code", "programme").alias(prefix)
        return df.select(
            "participant_id",
            F.col("best_ethnicity_code").alias(f"{prefix}_code"),
            enrolment,
        )

    change_type = (
        F.when(F.col("is_withdrawn"), "withdrawn")
        .when(F.col("new").isNull(), "left")
        .when(F.col("old").isNull(), "joined")
        .when(~F.col("old_code").eqNullSafe(F.col("new_code")), "recoded")
        .when(F.col("old") != F.col("new"), "regrouped")
        .otherwise("same")
    )
    joined_df = select_for_diff(old_df, "old").join(
        select_for_diff(new_df, "new"), "participant_id", "full"
    )
    flagged_df = joined_df.join(
        withdrawn_df.withColumn("is_withdrawn", F.lit(True)), "participant_id", "left"
    )
    return flagged_df.select(
        "participant_id", change_type.alias("change"), "old_code", "new_code", "new.*"
    )
