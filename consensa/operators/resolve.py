"""Resolve each participant's conflicting reports to a single value.

Reports have ``participant_id``, the attribute, ``source`` and ``source_date``, and each row counts as one report.
They are first aggregated into evidence, one row per participant, value and source, and the top-ranked row is selected.
Both steps use partial aggregation before the shuffle, so a participant contributes only a few rows per task however
many reports they have.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consensa.functions.lists import literal_array
from consensa.operators.policy import (
    ALL_SOURCES_POLICY,
    STANDARD_POLICY,
    ResolutionPolicy,
)


def evidence(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute ``n_reports`` and ``last_date`` per participant, value and source, including ineligible ones."""
    return reports.groupBy("participant_id", policy.attribute, "source").agg(
        F.count("*").alias("n_reports"), F.max("source_date").alias("last_date")
    )


def aggregate_evidence_by_participant(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return evidence partitioned by participant, so that later per-participant steps need no shuffle.

    Intended for coded attributes, where the vocabulary limits each participant to one row per code and source.
    """
    return evidence(reports, policy).repartition("participant_id")


def resolve(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per participant with reports, with the resolved value in the ``policy.result`` column."""
    if policy.values is None:
        return resolve_with_support(reports, policy).select(
            "participant_id", policy.result
        )
    # Candidate indexes keep shuffled rows narrow and collapse ineligible reports to at most two rows per participant.
    score = policy.strength(F.col("candidate"), F.count("*"), F.max("source_date"))
    return (
        reports.withColumn("candidate", policy.candidate())
        .groupBy("participant_id", "candidate")
        .agg(score.alias("strength"))
        .groupBy("participant_id")
        .agg(policy.value_of(F.max("strength")).alias(policy.result))
    )


def resolve_participant(
    reports: DataFrame, participant_id: str, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Resolve one participant, returning at most one row. The id is pushed down as a literal, never parsed as SQL."""
    return resolve(
        reports.filter(F.col("participant_id") == F.lit(participant_id)), policy
    )


def resolve_with_support(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Like ``resolve``, but add ``winning_source`` and its report count ``winning_count``, both null for fallbacks."""
    by_participant = evidence(reports, policy).groupBy("participant_id")
    return by_participant.agg(
        policy.elect().alias(policy.result),
        *_support_columns(F.min(policy.standing()), policy),
    )


def rank_candidates(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Rank each participant's eligible evidence, adding ``source_rank``, ``value_rank`` and overall ``row_rank``."""
    rank_window = Window.partitionBy("participant_id").orderBy(
        F.desc("n_reports"),
        F.desc("last_date"),
        "source_rank",
        "value_rank",
        policy.attribute,
    )
    return (
        evidence(reports.filter(policy.can_vote()), policy)
        .withColumns(
            {"source_rank": policy.source_rank(), "value_rank": policy.value_rank()}
        )
        .withColumn("row_rank", F.row_number().over(rank_window))
    )


def explain(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Like ``resolve_with_support``, but add the runner-up value (``rival``) and the deciding rule (``decided_by``)."""
    winner = F.col("winner")
    runner_up = F.col("rival")
    top_candidates = (
        evidence(reports, policy)
        .withColumn("standing", policy.standing())
        .withColumn(
            "winner", F.min("standing").over(Window.partitionBy("participant_id"))
        )
        .groupBy("participant_id")
        .agg(
            policy.elect(F.col("standing")).alias(policy.result),
            F.min("standing").alias("winner"),
            F.min(
                F.when(F.col(policy.attribute) != winner["value"], F.col("standing"))
            ).alias("rival"),
        )
    )
    decided_by = (
        F.when(
            winner.isNull() & (F.col(policy.result) == F.lit(policy.other)),
            "other_fallback",
        )
        .when(winner.isNull(), "unknown_fallback")
        .when(runner_up.isNull(), "only_code")
        .when(winner["by_count"] != runner_up["by_count"], "count")
        .when(winner["by_recency"] != runner_up["by_recency"], "recency")
        .when(winner["by_source"] != runner_up["by_source"], "source")
        .otherwise("prevalence")
    )
    return top_candidates.select(
        "participant_id",
        policy.result,
        *_support_columns(winner, policy),
        runner_up["value"].alias("rival"),
        decided_by.alias("decided_by"),
    )


def resolve_pooled(
    reports: DataFrame, policy: ResolutionPolicy = ALL_SOURCES_POLICY
) -> DataFrame:
    """Resolve using each value's report count across all eligible sources; ``n_votes`` is the winner's count.

    Ties are broken by latest date, then by the highest-priority source on that date, then by value priority.
    """
    n_votes = F.coalesce(-F.min("pooled")["by_count"], F.lit(0))
    by_participant = _build_sort_keys_by_method(reports, policy).groupBy(
        "participant_id"
    )
    return by_participant.agg(
        policy.elect(F.col("pooled")).alias(policy.result), n_votes.alias("n_votes")
    )


def compare_methods(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count participants by their standard value and their value under the pooled and latest-report methods."""
    resolved = (
        _build_sort_keys_by_method(reports, policy)
        .groupBy("participant_id")
        .agg(
            *[
                policy.elect(F.col(method)).alias(method)
                for method in ("standard", "pooled", "latest")
            ]
        )
    )
    pairs = resolved.unpivot(
        F.col("standard").alias("standard_code"),
        ["pooled", "latest"],
        "method",
        "method_code",
    )
    return pairs.groupBy("method", "standard_code", "method_code").agg(
        F.count("*").alias("n_participants")
    )


def compare_source_lists(
    reports: DataFrame,
    source_lists: Mapping[str, Sequence[str]],
    policy: ResolutionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count the resolved values that change or fall back under each named source list, in a single pass."""
    variants = [policy.with_sources(sources) for sources in source_lists.values()]
    resolved = (
        evidence(reports, policy)
        .groupBy("participant_id")
        .agg(
            policy.elect().alias("standard"),
            F.array(*[variant.elect() for variant in variants]).alias("variants"),
        )
    )

    def summarise_variant(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("policy"),
            F.count("*").alias("n_participants"),
            F.count_if(~value.eqNullSafe(F.col("standard"))).alias("n_changed"),
            F.count_if(value == F.lit(policy.other)).alias("n_other"),
            F.count_if(value.eqNullSafe(F.lit(policy.unknown))).alias("n_unknown"),
        )

    summaries = [
        summarise_variant(name, F.col("variants")[i])
        for i, name in enumerate(source_lists)
    ]
    return resolved.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def _support_columns(winner: Column, policy: ResolutionPolicy) -> list[Column]:
    source = F.get(literal_array(policy.sources), winner["by_source"] - 1)
    return [
        source.alias("winning_source"),
        (-winner["by_count"]).alias("winning_count"),
    ]


def _build_sort_keys_by_method(
    reports: DataFrame, policy: ResolutionPolicy
) -> DataFrame:
    """Return one row per participant and value, with its ``standard``, ``pooled`` and ``latest`` sort keys."""
    sort_key = F.col("standing")
    latest = F.col("latest")
    return (
        aggregate_evidence_by_participant(reports, policy)
        .withColumn("standing", policy.standing())
        .groupBy("participant_id", policy.attribute)
        .agg(
            F.min(sort_key).alias("standard"),
            F.min(sort_key.dropFields("by_count")).alias("latest"),
            F.sum(sort_key["by_count"]).alias("by_count"),
        )
        .withColumn(
            "pooled",
            F.when(
                latest.isNotNull(),
                F.struct("by_count", latest, latest["value"].alias("value")),
            ),
        )
    )
