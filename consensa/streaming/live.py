"""Streaming aggregations for the continuously updated tables.

Each is a single aggregation of counts, minima and maxima, with fixed-size state per key. These do not depend on arrival
order or micro-batch boundaries, and they are partially aggregated before the shuffle, even for hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.codes import USABLE_CODES
from consensa.functions.ethnicity import is_usable
from consensa.operators.policy import STANDARD_POLICY, ResolutionPolicy
from consensa.operators.vocabulary import with_labels


def current_codes(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Resolve a stream of deduplicated reports as ``resolve`` does. The policy must enumerate its values.

    A stream without a watermark cannot chain two aggregations, so each participant's state is one wide row with a
    count and a latest date for every possible candidate.
    """
    date_exprs = [
        f"if(candidate = {candidate}, source_date, NULL)"
        for candidate in range(policy.n_candidates)
    ]
    stats_sql = ", ".join(
        f"named_struct('n_reports', count({date_expr}), 'last_date', max({date_expr}))"
        for date_expr in date_exprs
    )
    stats_df = (
        reports.withColumn("candidate", policy.candidate())
        .groupBy("participant_id")
        .agg(
            F.expr(f"array({stats_sql})").alias("tallies"),
            F.max("candidate").alias("fallback"),
        )
    )
    strengths = F.transform(
        "tallies",
        lambda stats, candidate: policy.strength(
            candidate, stats["n_reports"], stats["last_date"]
        ),
    )
    max_strength_df = stats_df.withColumn(
        "strength", F.coalesce(F.array_max(strengths), "fallback")
    )
    return max_strength_df.select(
        "participant_id", policy.value_of(F.col("strength")).alias(policy.result)
    )


def monthly_counts(records_df: DataFrame, taxonomy_df: DataFrame) -> DataFrame:
    """Count records by source, visit month and super-category. Late-arriving rows count towards their visit month."""
    visit_month = F.trunc("source_date", "month").alias("visit_month")
    grouped = with_labels(records_df, taxonomy_df).groupBy(
        "source", visit_month, "ethnicity_supercat"
    )
    return grouped.agg(F.count("*").alias("n_records"))


def conflict_alerts(visits_df: DataFrame) -> DataFrame:
    """Return participants with multiple usable ``codes``, along with their latest visit date.

    ``conflict_date`` is the date on which the second distinct code was first reported.
    """
    code_col = F.col("ethnos")
    date_col = F.col("source_date")
    first_date_aggs = [
        F.struct(
            F.min(F.when(code_col == code, date_col)).alias("day"),
            F.lit(code).alias("code"),
        )
        for code in sorted(USABLE_CODES)
    ]
    first_occurrences = F.filter(
        F.array(*first_date_aggs), lambda occurrence: occurrence["day"].isNotNull()
    )
    participants_df = (
        visits_df.filter(
            F.col("participant_id").isNotNull()
            & is_usable(code_col)
            & date_col.isNotNull()
        )
        .groupBy("participant_id")
        .agg(first_occurrences.alias("firsts"), F.max(date_col).alias("last_date"))
    )
    return participants_df.filter(F.size("firsts") >= 2).select(
        "participant_id",
        F.array_join("firsts.code", ",").alias("codes"),
        F.sort_array("firsts.day")[1].alias("conflict_date"),
        "last_date",
    )
