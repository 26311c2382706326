"""Participant lookups, breakdowns, extracts and samples based on the resolved ethnicity code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consensa.codes import USABLE_CODES
from consensa.functions.ethnicity import is_other, is_unknown, is_usable
from consensa.functions.lists import collect_allowed_values
from consensa.operators.policy import STANDARD_POLICY, ResolutionPolicy
from consensa.operators.resolve import evidence, aggregate_evidence_by_participant
from consensa.operators.vocabulary import Vocabulary, with_labels


def compute_report_flags(reports: DataFrame) -> DataFrame:
    """Count each participant's reports and flag whether any source reported the "other" code or an unknown code."""
    code = F.col("ethnicity_code")
    return reports.groupBy("participant_id").agg(
        F.bool_or(is_other(code)).alias("got_other"),
        F.bool_or(is_unknown(code)).alias("got_unknown"),
        F.count("*").alias("n_reports"),
    )


def look_up(ids: DataFrame, participants: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the resolved code for each requested ``participant_id``, with a ``status`` explaining missing codes."""
    stored_ids = participants.select(
        F.col("id").alias("participant_id"), F.lit(True).alias("is_stored")
    )
    status = (
        F.when(F.col("best_ethnicity_code").isNotNull(), "resolved")
        .when(F.col("is_stored"), "no_reports")
        .otherwise("not_in_store")
    )
    requested_ids = ids.select("participant_id").dropna().distinct()
    joined = requested_ids.join(resolved, "participant_id", "left").join(
        stored_ids, "participant_id", "left"
    )
    return joined.select(
        "participant_id", "best_ethnicity_code", status.alias("status")
    )


def with_resolved_code(participants: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rename ``id`` to ``participant_id`` and add the resolved code, which is null for participants without reports."""
    return participants.withColumnRenamed("id", "participant_id").join(
        resolved, "participant_id", "left"
    )


def with_enrolment_codes(participants: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``group_code`` and ``programme`` by decoding the participant's two concept keys."""
    return vocabulary.decode(
        vocabulary.decode(participants, "group_cid", "group_code"),
        "programme_cid",
        "programme",
    )


def build_research_extract(
    participants: DataFrame,
    resolved: DataFrame,
    vocabulary: Vocabulary,
    taxonomy: DataFrame,
) -> DataFrame:
    """Return one labelled row per participant in the research library."""
    members = with_enrolment_codes(
        with_resolved_code(participants.filter("in_ngrl"), resolved), vocabulary
    )
    extract = members.select(
        "participant_id", "group_code", "programme", "best_ethnicity_code"
    )
    return with_labels(extract, taxonomy, "best_ethnicity_code")


def compute_cohort_breakdown(
    participants: DataFrame, resolved: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count participants by programme, group and resolved code, with each code's within-cohort and overall share."""
    n = F.col("n_participants")
    counts = (
        with_enrolment_codes(with_resolved_code(participants, resolved), vocabulary)
        .groupBy("programme", "group_code", "best_ethnicity_code")
        .agg(F.count("*").alias("n_participants"))
    )
    total_participants = participants.agg(F.count("*")).scalar()
    # The windows stay small because they run over combinations of vocabulary codes, not over participants.
    return counts.withColumns(
        {
            "share": n / F.sum(n).over(Window.partitionBy("programme", "group_code")),
            "overall_share": F.sum(n).over(Window.partitionBy("best_ethnicity_code"))
            / total_participants,
        }
    )


def count_reassigned_from_other(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count, by resolved code, the participants who reported the "other" code more often than any usable code."""
    code = F.col("ethnicity_code")
    n_reports = F.col("n_reports")
    participants = (
        aggregate_evidence_by_participant(reports, policy)
        .groupBy("participant_id", "ethnicity_code")
        .agg(
            F.sum(n_reports).alias("n_all_sources"),
            F.min(policy.standing()).alias("standing"),
        )
        .groupBy("participant_id")
        .agg(
            policy.elect(F.col("standing")).alias("assigned_code"),
            F.max(F.when(is_other(code), F.col("n_all_sources"))).alias("n_other"),
            F.max(F.when(is_usable(code), F.col("n_all_sources")).otherwise(0)).alias(
                "n_top_usable"
            ),
        )
    )
    return (
        participants.filter(F.col("n_other") > F.col("n_top_usable"))
        .groupBy("assigned_code")
        .agg(
            F.count("*").alias("n_participants"),
            F.sum("n_other").alias("n_other_reports"),
        )
        # Only one row per code remains. Collect them into a single row to get the total without rescanning the reports.
        .agg(
            F.collect_list(F.struct("*")).alias("codes"),
            F.sum("n_participants").alias("n_selected"),
        )
        .select(F.inline("codes"), "n_selected")
        .withColumn("share", F.col("n_participants") / F.col("n_selected"))
        .drop("n_selected")
    )


def find_conflicting_participants(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return participants with two or more distinct usable codes from any source, with ``n_codes`` and resolved code."""
    n_codes = F.size(
        collect_allowed_values(F.col("ethnicity_code"), USABLE_CODES)
    ).cast("long")
    by_participant = evidence(reports, policy).groupBy("participant_id")
    return by_participant.agg(
        policy.elect().alias(policy.result), n_codes.alias("n_codes")
    ).filter("n_codes >= 2")
