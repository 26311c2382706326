"""Jobs that build reports and extracts from the resolved codes for researchers and service planners."""

from pyspark.sql import DataFrame, SparkSession

from consensa.operators import activity, cohorts
from consensa.operators.sampling import stratified_sample
from consensa.plans.inputs import Inputs, dropping
from consensa.release import build_extract, publish_release
from consensa.scratch import new_scratch_path
from consensa.session import small_tasks
from consensa.sources.extracts import publish_extract, read_extract


def cohort_ethnicity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the resolved code for each sequenced participant, or the reason it is missing."""
    inputs = Inputs(spark, folder)
    return cohorts.look_up(
        inputs.read("sample_stats"), inputs.read("participant"), inputs.resolved()
    )


def cohort_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each programme and group's ethnicity distribution with the overall one, to show under-recruitment."""
    inputs = Inputs(spark, folder)
    return cohorts.compute_cohort_breakdown(
        inputs.read("participant"), inputs.resolved(), inputs.vocabulary
    )


def research_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one labelled row per participant in the research library, partitioned by programme, and read it back.

    Publishing to the same ``output`` again overwrites the extract. ``output`` defaults to a scratch folder.
    """
    inputs = Inputs(spark, folder)
    output = output or new_scratch_path(spark, "research-extract")
    df = cohorts.build_research_extract(
        inputs.read("participant"),
        inputs.resolved(),
        inputs.vocabulary,
        inputs.taxonomy(),
    )
    publish_extract(df, output, split_by="programme")
    return read_extract(spark, output)


def research_release(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next release on a copy of the store and return the changes relative to the current extract."""
    inputs = Inputs(spark, folder)
    extract_path = new_scratch_path(spark, "extract")
    changes_path = new_scratch_path(spark, "changes")
    incoming_tables = ("apc", "op", "ae", "registration", "participant_record")
    with small_tasks(spark), dropping(inputs.copy_store(*incoming_tables)) as store:
        publish_extract(
            build_extract(store.snapshot(), inputs.taxonomy()),
            extract_path,
            split_by="programme",
        )
        return publish_release(
            store, inputs.read, inputs.taxonomy(), extract_path, changes_path
        ).changes


def activity_by_resolved_code(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise hospital activity by year and resolved code, and how often that fills or overrides the visit's code."""
    inputs = Inputs(spark, folder)
    return activity.activity_by_resolved_code(inputs.visits(), inputs.resolved())


def conflict_review_sample(
    spark: SparkSession, folder: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Reproducibly sample participants with conflicting reports for manual review, stratified by resolved code."""
    conflicts = cohorts.find_conflicting_participants(Inputs(spark, folder).reports())
    return stratified_sample(
        conflicts, "participant_id", "best_ethnicity_code", size, seed
    )
