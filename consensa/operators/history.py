"""Track changes in reported codes and resolved values over time.

These jobs need each participant's reports in date order. Each window runs over rows already reduced to one per
calendar day, so its size is bounded by the date range regardless of how many reports a participant has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consensa.operators.policy import STANDARD_POLICY, ResolutionPolicy


def build_resolved_periods(
    reports: DataFrame, policy: ResolutionPolicy = STANDARD_POLICY
) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` periods during which each participant's resolved value was unchanged.

    A new report can only increase a candidate's strength. The resolved value on a given date is therefore the candidate
    with the highest strength up to that date, so a running maximum avoids rerunning the resolution for every date.
    """
    candidate_window = Window.partitionBy(
        "participant_id", policy.attribute, "source"
    ).orderBy("source_date")
    date_window = Window.partitionBy("participant_id").orderBy("valid_from")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    strength = policy.strength(
        policy.candidate(), F.col("n_so_far"), F.col("source_date")
    )
    resolved_value = F.col(policy.result)
    return (
        reports.withColumn("n_so_far", F.row_number().over(candidate_window))
        # Among reports that are ineligible to vote, only the first can affect the result, by triggering a fallback.
        .filter(policy.can_vote() | (F.col("n_so_far") == 1))
        .groupBy("participant_id", F.col("source_date").alias("valid_from"))
        .agg(F.max(strength).alias("strength"))
        .withColumn("strength", F.max("strength").over(cumulative_window))
        .withColumn(policy.result, policy.value_of(F.col("strength")))
        .withColumn(
            "continues",
            (F.row_number().over(date_window) > 1)
            & resolved_value.eqNullSafe(F.lag(resolved_value).over(date_window)),
        )
        .filter(~F.col("continues"))
        .select(
            "participant_id",
            "valid_from",
            F.lead("valid_from").over(date_window).alias("valid_to"),
            resolved_value,
        )
    )


def count_code_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between consecutive codes in each participant's distinct reports, ordered by date and code."""
    date_window = Window.partitionBy("participant_id").orderBy("source_date")
    daily_codes = (
        records.dropna(subset=["participant_id", "source_date", "ethnicity_id"])
        .groupBy("participant_id", "source_date")
        .agg(F.sort_array(F.collect_set("ethnicity_id")).alias("codes"))
        .withColumns(
            {
                "code_before": F.lag(F.element_at("codes", -1)).over(date_window),
                "days_since": F.datediff(
                    "source_date", F.lag("source_date").over(date_window)
                ),
            }
        )
    )
    is_first_of_day = F.col("place") == 0
    transitions = daily_codes.select(
        "*", F.posexplode("codes").alias("place", "to_code")
    ).select(
        "participant_id",
        F.when(is_first_of_day, F.col("code_before"))
        .otherwise(F.get("codes", F.col("place") - 1))
        .alias("from_code"),
        "to_code",
        F.when(is_first_of_day, F.col("days_since")).otherwise(0).alias("gap_days"),
    )
    return (
        transitions.filter(F.col("from_code").isNotNull())
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_distinct("participant_id").alias("n_participants"),
            F.avg("gap_days").alias("mean_gap_days"),
        )
    )
