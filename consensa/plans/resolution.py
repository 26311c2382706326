"""Jobs that resolve conflicting reports to a single value, explain the choice and measure its robustness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.functions.lists import map_lookup
from consensa.operators import cohorts, history, identity, resolve
from consensa.operators.feeds import OUTPATIENTS, STORE_SOURCE_BY_TAG, normalise_visits
from consensa.operators.joins import as_of_join
from consensa.operators.policy import ALL_SOURCES_POLICY, ResolutionPolicy
from consensa.operators.vocabulary import with_labels
from consensa.plans.inputs import Inputs
from consensa.store.view import build_resolution_query

SOURCE_LISTS = {
    "apc_only": ("hes_apc",),
    "dams_only": ("dams",),
    "dams_first": ("dams", "hes_apc"),
    "four_sources": ALL_SOURCES_POLICY.sources,
}


def best_ethnicity(
    spark: SparkSession, folder: str, view: str | None = None
) -> DataFrame:
    """Resolve one code per reporting participant by frequency, recency, source priority and population prevalence.

    Reports are counted per code and source. A participant with no usable code from an eligible source falls back to S
    if they ever reported it, and to 99 otherwise. If ``view`` is given, the result is also registered as a temporary
    view of that name, which picks up reports added to the folder later. Every store is created with an equivalent
    view, ``vw_participant_ethnicity``.
    """
    inputs = Inputs(spark, folder)
    if view:
        reports_table, concepts_table = (
            f"parquet.`{inputs.path(name)}`"
            for name in ("reported_ethnicity", "concept")
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS {build_resolution_query(reports_table, concepts_table, broadcast=False)}"
        )
    return inputs.resolved()


def best_ethnicity_lookup(
    spark: SparkSession, folder: str, participant_id: str | None = None
) -> DataFrame:
    """Resolve the code for a single participant only, defaulting to the smallest participant ID."""
    inputs = Inputs(spark, folder)
    if participant_id is None:
        participant_id = (
            inputs.read("reported_ethnicity").agg(F.min("participant_id")).first()[0]
        )
    return resolve.resolve_participant(inputs.reports(), participant_id)


def decoded_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored reports with concept keys decoded to codes and labels."""
    return Inputs(spark, folder).reports().filter(F.col("source").isNotNull())


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's evidence per code and source, ranked as the resolver ranks it."""
    ranked_df = resolve.rank_candidates(Inputs(spark, folder).reports())
    return ranked_df.withColumnsRenamed(
        {
            "n_reports": "eth_count",
            "last_date": "max_source_date",
            "value_rank": "population_rank",
        }
    )


def participant_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each reporting participant ever gave the "other" or an unknown code, which sets their fallback."""
    return cohorts.compute_report_flags(Inputs(spark, folder).reports())


def resolution_explained(spark: SparkSession, folder: str) -> DataFrame:
    """Return each resolved code with its runner-up and the deciding rule, for answering questions about a result."""
    return resolve.explain(Inputs(spark, folder).reports()).withColumnRenamed(
        "rival", "rival_code"
    )


def best_ethnicity_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve one code per participant directly from the five feeds, pooling each code's day counts across sources."""
    inputs = Inputs(spark, folder)
    reports_df = with_labels(inputs.records(), inputs.taxonomy(), how="inner").select(
        "participant_id",
        F.col("ethnicity_id").alias("ethnicity_code"),
        map_lookup(F.col("source"), STORE_SOURCE_BY_TAG).alias("source"),
        "source_date",
    )
    return resolve.resolve_pooled(reports_df.dropna().distinct())


def resolution_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Count the participants whose code would change if sources were pooled or the latest report were used."""
    return resolve.compare_methods(Inputs(spark, folder).reports())


def source_policy_sensitivity(
    spark: SparkSession,
    folder: str,
    source_lists: Mapping[str, Sequence[str]] = SOURCE_LISTS,
) -> DataFrame:
    """Count the resolved codes that depend on which sources are eligible and on their priority order."""
    return resolve.compare_source_lists(Inputs(spark, folder).reports(), source_lists)


def other_code_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Count by resolved code the participants whose most frequent code is "other", which the resolver overrides."""
    return cohorts.count_reassigned_from_other(Inputs(spark, folder).reports())


def best_ethnicity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each participant's resolved code as their reports accumulated."""
    return history.build_resolved_periods(Inputs(spark, folder).reports())


def outpatient_code_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each outpatient appointment to the code resolved as of its date, ignoring later stored reports."""
    inputs = Inputs(spark, folder)
    visits_df = normalise_visits(inputs.read(OUTPATIENTS.table), OUTPATIENTS)
    visits_df = visits_df.select(
        "record_key", "participant_id", F.col("source_date").alias("visit_date")
    )
    joined_df = as_of_join(
        visits_df,
        history.build_resolved_periods(inputs.reports()),
        "participant_id",
        "visit_date",
    )
    return joined_df.select(
        *visits_df.columns, F.col("best_ethnicity_code").alias("code_as_of")
    )


def resolve_any_attribute(
    spark: SparkSession,
    folder: str,
    attribute: str = "provider",
    priority: Sequence[str] = ("apc", "ae", "op"),
) -> DataFrame:
    """Apply the resolver to any column of the hospital feeds; by default, find each patient's usual hospital."""
    policy = ResolutionPolicy(attribute, priority)
    visits_df = (
        Inputs(spark, folder).visits().dropna(subset=["participant_id", "source_date"])
    )
    visit_days_df = visits_df.select(
        "participant_id", attribute, F.col("feed").alias("source"), "source_date"
    ).distinct()
    resolved_df = resolve.resolve_with_support(visit_days_df, policy)
    return resolved_df.select(
        "participant_id",
        F.col(policy.result).alias(attribute),
        F.col("winning_source").alias("feed"),
        F.coalesce("winning_count", F.lit(0)).alias("n_days"),
    )


def linked_id_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Link registered IDs into persons through shared registry subjects, and resolve one code per person."""
    inputs = Inputs(spark, folder)
    person_ids_df = identity.assign_person_ids(inputs.read("registration"))
    return identity.resolve_persons(
        person_ids_df, inputs.read("reported_ethnicity"), inputs.vocabulary
    )
