"""Jobs that profile the raw feeds: code distributions, record counts per participant and agreement between sources."""

from pyspark.sql import DataFrame, SparkSession

from consensa.operators import agreement, feeds, history, observations, profile
from consensa.operators.vocabulary import with_labels
from consensa.plans.inputs import Inputs


def harmonised_records(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three hospital feeds and both registries into the labelled records that all profiling is based on."""
    return Inputs(spark, folder).labelled_records()


def registration_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return both registries' distinct enrolment records, dated by joining to their events, subjects and messages."""
    return feeds.build_registration_records(
        feeds.Registry.read(Inputs(spark, folder).read)
    )


def apc_nested_records(spark: SparkSession, folder: str) -> DataFrame:
    """Group each participant's admission reports into one nested record, as input for the nested record loader."""
    return observations.nested_records(Inputs(spark, folder).read("apc"))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute record counts and shares by label and super-category, descending; unlabelled records count under null."""
    return profile.compute_category_frequencies(
        profile.with_unit_count(Inputs(spark, folder).labelled_records())
    )


def conflict_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each participant's records and distinct codes, both including and excluding unknown codes."""
    inputs = Inputs(spark, folder)
    # Aggregate before adding labels to keep the long label strings out of the only large shuffle.
    return profile.conflict_profile(
        with_labels(profile.count_codes(inputs.records()), inputs.taxonomy())
    )


def record_count_histogram(
    spark: SparkSession, folder: str, width: int = 100
) -> DataFrame:
    """Compute a histogram of records per participant, showing how much evidence is available for each."""
    record_counts_df = profile.count_records_per_participant(
        profile.with_unit_count(Inputs(spark, folder).records())
    )
    return profile.record_count_histogram(record_counts_df, width)


def distinct_code_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of distinct codes per participant, showing how common conflicts are."""
    return profile.distinct_code_histogram(conflict_profile(spark, folder))


def participant_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's most frequent label and super-category, with ties marked as unclear."""
    inputs = Inputs(spark, folder)
    return profile.compute_modes_from_records(inputs.records(), inputs.taxonomy())


def mode_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count participants by their most frequent label and super-category, as a majority-vote baseline."""
    distribution_df = profile.compute_mode_distribution(
        participant_modes(spark, folder)
    )
    return distribution_df.drop("share").withColumnsRenamed(
        {"category": "modal_value", "n": "n_participants"}
    )


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count participants by the exact set of sources they appear in, and how many have usable or conflicting codes."""
    return agreement.compute_source_coverage(Inputs(spark, folder).records())


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed and chance-corrected agreement of each pair of sources on their shared participants."""
    return agreement.compute_source_agreement(Inputs(spark, folder).records())


def code_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count code transitions between each participant's consecutive reports, with the interval in days."""
    inputs = Inputs(spark, folder)
    return history.count_code_transitions(
        with_labels(inputs.records(), inputs.taxonomy(), how="inner")
    )


def conflicting_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the code pairs reported for the same participants, and whether each pair crosses super-categories."""
    inputs = Inputs(spark, folder)
    return agreement.compute_code_overlap(inputs.records(), inputs.taxonomy())
