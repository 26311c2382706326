"""Compare the codes recorded on hospital visits with each participant's resolved code.

Visits are pre-aggregated per participant before the join to avoid skew: a placeholder id covering a third of a feed is
reduced to a few rows. Most groups contain only one or two visits, though, so the join's partition count scales with the
size of the feeds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.functions.ethnicity import is_other, is_unknown, is_usable
from consensa.operators.joins import estimate_num_partitions


def activity_by_resolved_code(visits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count visits per feed, year and resolved code, and how often that code fills in or overrides the visit's code."""
    group_keys = ["feed", "visit_year", "best_ethnicity_code"]
    visits_with_year = visits.withColumn("visit_year", F.year("source_date"))
    visit_counts = visits_with_year.groupBy(
        "participant_id", "feed", "visit_year", _usable_code()
    ).count()
    joined = _join_resolved(visit_counts, resolved)
    is_resolved = is_usable(F.col("best_ethnicity_code"))
    per_participant = joined.groupBy("participant_id", *group_keys).agg(
        F.sum("count").alias("n_rows"),
        _count_rows_where(is_resolved & F.col("usable_code").isNull()).alias(
            "n_filled"
        ),
        _count_rows_where(
            is_resolved & (F.col("usable_code") != F.col("best_ethnicity_code"))
        ).alias("n_overruled"),
    )
    return per_participant.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("participant_id").alias("n_participants"),
        F.sum("n_filled").alias("n_filled"),
        F.sum("n_overruled").alias("n_overruled"),
    )


def provider_quality(visits: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return each provider's share of unknown and "other" codes, and of usable codes that differ from the resolved code."""
    visit_counts = visits.groupBy("participant_id", "provider", _usable_code()).agg(
        F.count("*").alias("count"),
        F.count_if(is_unknown(F.col("ethnos"))).alias("n_unknown"),
        F.count_if(is_other(F.col("ethnos"))).alias("n_other"),
    )
    joined = _join_resolved(
        visit_counts, resolved.filter(is_usable(F.col("best_ethnicity_code")))
    )
    is_mismatch = F.col("usable_code") != F.col("best_ethnicity_code")
    return joined.groupBy("provider").agg(
        F.sum("count").alias("n_rows"),
        (F.sum("n_unknown") / F.sum("count")).alias("unknown_share"),
        (F.sum("n_other") / F.sum("count")).alias("other_share"),
        _count_rows_where(is_mismatch.isNotNull()).alias("n_compared"),
        F.try_divide(
            _count_rows_where(is_mismatch), _count_rows_where(is_mismatch.isNotNull())
        ).alias("disagree_share"),
    )


def _join_resolved(visit_counts: DataFrame, resolved: DataFrame) -> DataFrame:
    n_partitions = estimate_num_partitions(visit_counts, resolved)
    visit_counts, resolved = (
        df.repartition(n_partitions, "participant_id")
        for df in (visit_counts, resolved)
    )
    return visit_counts.join(resolved, "participant_id", "left")


def _usable_code() -> Column:
    return F.when(is_usable(F.col("ethnos")), F.col("ethnos")).alias("usable_code")


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
