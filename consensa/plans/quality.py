"""Read-only data quality checks on the feeds, the store and data waiting to be loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.codes import (
    ANCESTRY_SYSTEM,
    ETHNICITY_SYSTEM,
    GROUP_SYSTEM,
    PROGRAMME_SYSTEM,
    SOURCE_SYSTEM,
)
from consensa.operators import activity, audits, integrity
from consensa.operators.feeds import Registry, union_by_name
from consensa.operators.integrity import ForeignKey
from consensa.operators.screening import validate_entries
from consensa.plans.inputs import Inputs
from consensa.store.constraints import check_constraints
from consensa.store.tables import (
    ANCESTRY,
    CONCEPTS,
    FOREIGN_KEYS,
    PARTICIPANTS,
    REPORTS,
)

REQUIRED_CODE_SYSTEMS = (
    GROUP_SYSTEM,
    PROGRAMME_SYSTEM,
    ETHNICITY_SYSTEM,
    SOURCE_SYSTEM,
    ANCESTRY_SYSTEM,
)


def missing_codesystems(
    spark: SparkSession, folder: str, required: Sequence[str] = REQUIRED_CODE_SYSTEMS
) -> DataFrame:
    """Return the size of each required code system, so that an empty one is detected before it fails a load."""
    return Inputs(spark, folder).vocabulary.system_sizes(required)


def concept_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored values and participants that reference each concept; unused concepts have zero counts."""
    inputs = Inputs(spark, folder)
    return integrity.count_concept_usage(
        inputs.read("concept"),
        inputs.read(PARTICIPANTS.name),
        inputs.read(REPORTS.name),
    )


def store_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the violations of each key and not-null constraint on the stored tables; run before migrating a store."""
    inputs = Inputs(spark, folder)
    return check_constraints(
        lambda name: (
            inputs.whole_vocabulary() if name == CONCEPTS.name else inputs.read(name)
        )
    )


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the primary keys that would be duplicated if the nested records were appended instead of merged."""
    inputs = Inputs(spark, folder)
    integrity.validate_vocabulary(inputs.read("concept"))
    records_df = inputs.read("participant_record")
    ids_df = union_by_name([inputs.read(PARTICIPANTS.name), records_df]).select(
        F.col("id").alias("participant_id")
    )
    reports_df = union_by_name(
        [inputs.read(REPORTS.name), validate_entries(records_df, inputs.vocabulary)]
    )
    duplicates_by_table = {
        PARTICIPANTS.name: integrity.find_duplicate_keys(ids_df, ["participant_id"]),
        REPORTS.name: integrity.find_duplicate_keys(reports_df, REPORTS.key),
    }
    violations_df = union_by_name(
        df.withColumn("table_name", F.lit(name))
        for name, df in duplicates_by_table.items()
    )
    return violations_df.select("table_name", *REPORTS.key, "n_rows")


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned participant and concept references in the store and in incoming samples and registration forms."""
    foreign_keys = [
        *(key for key in FOREIGN_KEYS if key.table != ANCESTRY.name),
        ForeignKey("sample_stats", "participant_id", PARTICIPANTS.name, "id"),
        ForeignKey(
            "registration", "participant_identifiers_id", PARTICIPANTS.name, "id"
        ),
    ]
    return integrity.find_foreign_key_violations(
        Inputs(spark, folder).read, foreign_keys
    )


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find required columns that a nested record or one of its entries would leave null, for the supplier to fix."""
    inputs = Inputs(spark, folder)
    return integrity.find_nested_null_violations(
        inputs.read("participant_record"), inputs.vocabulary
    )


def source_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each hospital feed's dates that are missing, unparseable, after the delivery date or delivered late."""
    return audits.date_audit(Inputs(spark, folder).visits())


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """List raw ethnicity codes missing from the vocabulary, by feed, with usage counts and a suggested correction."""
    inputs = Inputs(spark, folder)
    columns = ["feed", "participant_id", "raw_code"]
    visits_df = inputs.visits().select("feed", "participant_id", "ethnos")
    registrations_df = inputs.read("registration").select(
        F.lit("registration"), "participant_identifiers_id", "ethnicity_id"
    )
    return audits.unmapped_codes(
        union_by_name([visits_df.toDF(*columns), registrations_df.toDF(*columns)]),
        inputs.vocabulary,
    )


def mangled_participant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed IDs that match a stored ID except for padding or lost zeros and would load as new participants."""
    inputs = Inputs(spark, folder)
    return audits.mangled_ids(inputs.visits(), inputs.read(PARTICIPANTS.name))


def resent_code_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find visits resent with a different code. Loads never delete reports, so a correction replaces nothing."""
    return audits.resent_with_other_code(Inputs(spark, folder).visits())


def apc_exclusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the admissions load, counting every row either as new or under its exclusion reason."""
    inputs = Inputs(spark, folder)
    return audits.load_outcomes(
        inputs.read("apc"), inputs.read(REPORTS.name), inputs.vocabulary
    )


def store_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find participants whose stored admission reports differ from the current feed, in either direction."""
    inputs = Inputs(spark, folder)
    return audits.reconcile(
        inputs.read("apc"), inputs.read(REPORTS.name), inputs.vocabulary
    )


def registration_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find registration forms with no matching event, subject or message, which every job would silently drop."""
    return audits.unlinked_registrations(Registry.read(Inputs(spark, folder).read))


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records with a usable, "other", unknown, missing or unmapped code, per source and year."""
    return audits.completeness(Inputs(spark, folder).records())


def provider_coding_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each hospital records an unknown or "other" code, or disagrees with the resolved code."""
    inputs = Inputs(spark, folder)
    return activity.provider_quality(inputs.visits(), inputs.resolved())
