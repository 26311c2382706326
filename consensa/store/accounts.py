"""Audit queries that report the results of a load from its committed snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.codes import SOURCE_SYSTEM
from consensa.operators.feeds import STORE_SOURCE_BY_TAG, union_by_name
from consensa.operators.screening import validate_participants, filter_valid_rows
from consensa.operators.vocabulary import Vocabulary
from consensa.scratch import materialise
from consensa.session import small_tasks
from consensa.sources.tables import literal_table
from consensa.store.database import Snapshot
from consensa.store.loads import LoadResult
from consensa.store.tables import ANCESTRY, CONCEPTS, PARTICIPANTS, QUARANTINE, REPORTS


def get_participants_with_counts(snapshot: Snapshot) -> DataFrame:
    """Return all stored participants with their report count (``n_reports``) across all sources."""
    counts_df = (
        snapshot.read(REPORTS)
        .groupBy(F.col("participant_id").alias("id"))
        .agg(F.count("*").alias("n_reports"))
    )
    return (
        snapshot.read(PARTICIPANTS)
        .join(counts_df, "id", "left")
        .fillna(0, ["n_reports"])
    )


def get_reports_with_participants(snapshot: Snapshot) -> DataFrame:
    """Return all stored reports with an ``is_new`` flag, left-joined to their participants."""
    participants_df = snapshot.read(PARTICIPANTS).withColumnRenamed(
        "id", "participant_id"
    )
    return snapshot.read_marked(REPORTS).join(participants_df, "participant_id", "left")


def get_participants_with_reports(snapshot: Snapshot) -> DataFrame:
    """Return all stored participants left-joined to their reports."""
    return snapshot.read(PARTICIPANTS).join(
        snapshot.read(REPORTS).withColumnRenamed("participant_id", "id"), "id", "left"
    )


def get_participant_outcomes(snapshot: Snapshot, records_df: DataFrame) -> DataFrame:
    """Return all stored participants with their ``outcome`` after running ``upsert_participants`` on ``records_df``.

    The outcome is ``inserted``, ``updated`` or ``unchanged``, or ``untouched`` if they had no valid input record.
    """
    previous_snapshot = snapshot.database.snapshot(snapshot.version - 1)
    existing_ids_df = previous_snapshot.read(PARTICIPANTS).select(
        "id", F.lit(True).alias("was_known")
    )
    valid_df = filter_valid_rows(
        validate_participants(records_df, Vocabulary(snapshot.read(CONCEPTS)))
    )
    incoming_ids_df = valid_df.select("id", F.lit(True).alias("was_offered")).distinct()
    outcome = (
        F.when(F.col("was_known").isNull(), "inserted")
        .when(F.col("is_new"), "updated")
        .when(F.col("was_offered"), "unchanged")
        .otherwise("untouched")
    )
    joined_df = (
        snapshot.read_marked(PARTICIPANTS)
        .join(existing_ids_df, "id", "left")
        .join(incoming_ids_df, "id", "left")
    )
    return joined_df.select(*PARTICIPANTS.columns, outcome.alias("outcome"))


def summarise_load_by_source(load_result: LoadResult) -> DataFrame:
    """Summarise a ``load_records`` run by source.

    Counts input and quarantined records, inserted and stored reports, and distinct participants.
    """
    counts = [
        (
            source,
            load_result.n_accepted(source) + load_result.n_quarantined(source),
            load_result.n_quarantined(source),
        )
        for source in sorted(set(STORE_SOURCE_BY_TAG.values()))
    ]
    input_counts_df = literal_table(
        load_result.snapshot.database.spark,
        counts,
        "source string, n_records long, n_quarantined long",
    )
    input_counts_df = Vocabulary(load_result.snapshot.read(CONCEPTS)).encode(
        input_counts_df, "source", SOURCE_SYSTEM, "source_cid"
    )
    stored_counts_df = (
        load_result.snapshot.read_marked(REPORTS)
        .groupBy("source_cid")
        .agg(
            F.count_if("is_new").alias("n_inserted"),
            F.count("*").alias("n_stored"),
            F.count_distinct("participant_id").alias("n_participants"),
        )
    )
    # A participant's reports span all buckets, so the distinct count keeps most of each task's input rows in memory.
    with small_tasks(stored_counts_df.sparkSession):
        return materialise(
            input_counts_df.join(stored_counts_df, "source_cid", "left")
            .drop("source_cid")
            .fillna(0),
            "by-source",
        )


def compute_totals(snapshot: Snapshot) -> DataFrame:
    """Return a single row counting stored participants, participants in the research library, and reports."""
    participants_df = snapshot.read(PARTICIPANTS).select("id", "in_ngrl")
    reports_df = snapshot.read(REPORTS).select(F.lit(True).alias("is_report"))
    return union_by_name([participants_df, reports_df]).agg(
        F.count("id").alias("n_participants"),
        F.count_if("in_ngrl").alias("n_in_ngrl"),
        F.count("is_report").alias("n_reports"),
    )


def get_stored_ancestry(snapshot: Snapshot) -> DataFrame:
    """Return all stored ancestry proportions, with the concept key decoded to the ``ancestry`` name."""
    decoded_df = Vocabulary(snapshot.read(CONCEPTS)).decode(
        snapshot.read(ANCESTRY), "ancestry_cid", "ancestry"
    )
    return decoded_df.select("participant_id", "ancestry", F.col("prop").cast("double"))


def count_rows_per_participant(snapshot: Snapshot) -> DataFrame:
    """Count participant, report, ancestry and quarantined rows (with duplicates) per ``participant_id``, including null."""
    one = F.lit(1)
    count_dfs = [
        snapshot.read(PARTICIPANTS).select(
            F.col("id").alias("participant_id"), one.alias("n_participants")
        ),
        snapshot.read(REPORTS).select("participant_id", one.alias("n_reports")),
        snapshot.read(ANCESTRY).select("participant_id", one.alias("n_ancestry")),
        snapshot.read(QUARANTINE).select(
            "participant_id", F.col("n_copies").alias("n_quarantined")
        ),
    ]
    return _sum_by_participant(union_by_name(count_dfs))


def get_withdrawal_outcomes(
    previous_counts_df: DataFrame,
    requests_df: DataFrame,
    snapshot: Snapshot,
    resolved_df: DataFrame,
) -> DataFrame:
    """Return the ``outcome`` and the removed and remaining row counts for each previously stored or requested ID.

    ``previous_counts_df`` is the result of ``count_rows_per_participant`` before the withdrawal.
    """
    n_rows = F.expr("n_participants + n_reports + n_ancestry + n_quarantined")
    request_counts_df = requests_df.select(
        "participant_id", F.lit(1).alias("n_requests")
    ).dropna()
    counts_df = union_by_name(
        [
            previous_counts_df.select("participant_id", n_rows.alias("n_before")),
            request_counts_df,
            count_rows_per_participant(snapshot),
        ]
    )
    n_removed = F.col("n_before") - n_rows
    outcome = (
        F.when(F.col("n_requests") == 0, "kept")
        .when(n_removed > 0, "withdrawn")
        .otherwise("not_found")
    )
    with_codes_df = _sum_by_participant(counts_df).join(
        resolved_df, "participant_id", "left"
    )
    return with_codes_df.select(
        "participant_id",
        outcome.alias("outcome"),
        n_removed.alias("n_removed"),
        (F.col("n_participants") > 0).alias("is_participant"),
        "n_reports",
        "n_ancestry",
        "n_quarantined",
        "best_ethnicity_code",
    )


def _sum_by_participant(counts_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts_df.columns
        if name != "participant_id"
    ]
    return counts_df.groupBy("participant_id").agg(*sum_exprs)
