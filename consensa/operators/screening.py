"""Encode incoming rows against the vocabulary and flag those that cannot be stored.

Validation never drops rows. It adds concept keys and a ``fault`` column that is null for valid rows, so loads, dry runs
and audits all apply the same rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.codes import (
    ETHNICITY_SYSTEM,
    GROUP_SYSTEM,
    PROGRAMME_SYSTEM,
    SOURCE_SYSTEM,
)
from consensa.functions.dates import leading_date
from consensa.functions.ethnicity import is_legacy
from consensa.functions.lists import map_lookup
from consensa.operators.feeds import ADMISSIONS, STORE_SOURCE_BY_TAG, HospitalFeed
from consensa.operators.vocabulary import Vocabulary

# ``fault`` values for hospital rows, in the order they are checked. Skipped rows contain no report and are not errors.
SKIP_REASONS = ("null_code", "legacy_code", "null_date")
ERROR_REASONS = ("null_participant", "unknown_code", "bad_date")


@dataclass(frozen=True)
class EnrolmentDefaults:
    """Default enrolment values for participants who appear only in a feed."""

    group: str = "100k_ca"
    in_ngrl: bool = True
    programme: str = "100k"


def skip_reason(feed: HospitalFeed) -> Column:
    """Return the reason to skip a hospital row, or null if the row contains a report to validate."""
    return (
        F.when(F.col("ethnos").isNull(), "null_code")
        .when(is_legacy(F.col("ethnos")), "legacy_code")
        .when(F.col(feed.date_column).isNull(), "null_date")
    )


def filter_skipped_rows(df: DataFrame, feed: HospitalFeed) -> DataFrame:
    """Drop hospital rows that have a ``skip_reason``, using a predicate that can be pushed down to the scan."""
    return df.filter(~is_legacy(F.col("ethnos")) & F.col(feed.date_column).isNotNull())


def validate_visits(
    visits: DataFrame, vocabulary: Vocabulary, feed: HospitalFeed = ADMISSIONS
) -> DataFrame:
    """Add ``ethnicity_cid``, ``source_date`` and a ``fault`` from ``SKIP_REASONS`` or ``ERROR_REASONS`` to a feed."""
    error = _first_null_error(
        participant_id="null_participant",
        ethnicity_cid="unknown_code",
        source_date="bad_date",
    )
    return (
        vocabulary.encode(visits, "ethnos", ETHNICITY_SYSTEM, "ethnicity_cid")
        .withColumn("source_date", leading_date(F.col(feed.date_column)))
        .withColumn("fault", F.coalesce(skip_reason(feed), error))
    )


def validate_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``store_source``, both concept keys and ``fault`` to harmonised records. Every ``fault`` here is an error."""
    error = _first_null_error(
        participant_id="null_participant",
        source_date="no_date",
        ethnicity_id="null_code",
        ethnicity_cid="unknown_code",
        source_cid="unknown_source",
    )
    encoded = records.withColumn(
        "store_source", map_lookup(F.col("source"), STORE_SOURCE_BY_TAG)
    )
    encoded = vocabulary.encode(encoded, "store_source", SOURCE_SYSTEM, "source_cid")
    return vocabulary.encode(
        encoded, "ethnicity_id", ETHNICITY_SYSTEM, "ethnicity_cid"
    ).withColumn("fault", error)


def validate_participants(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``group_cid``, ``programme_cid`` and ``fault`` to nested records, validating only their top-level fields."""
    encoded = vocabulary.encode(records, "group_code", GROUP_SYSTEM, "group_cid")
    encoded = vocabulary.encode(encoded, "programme", PROGRAMME_SYSTEM, "programme_cid")
    error = _first_null_error(
        id="null_participant",
        group_cid="unknown_group",
        programme_cid="unknown_programme",
    )
    return encoded.withColumn("fault", error)


def explode_entries(records: DataFrame) -> DataFrame:
    """Explode nested records into one report per array entry, with its ``record_seq`` and 1-based ``entry_no``."""
    return records.select(
        "record_seq", "id", F.posexplode("reported_ethnicities").alias("place", "entry")
    ).select(
        "record_seq",
        (F.col("place") + 1).alias("entry_no"),
        F.col("id").alias("participant_id"),
        "entry.ethnicity_code",
        "entry.source",
        "entry.source_date",
    )


def validate_reports(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add both concept keys and ``fault`` to flat reports, parsing ``source_date`` and keeping its ``date_text``."""
    encoded = vocabulary.encode(
        reports, "ethnicity_code", ETHNICITY_SYSTEM, "ethnicity_cid"
    )
    encoded = vocabulary.encode(encoded, "source", SOURCE_SYSTEM, "source_cid")
    date_text = F.col("source_date").cast("string")
    error = _first_null_error(
        ethnicity_cid="unknown_code",
        source_cid="unknown_source",
        source_date="bad_date",
    )
    parsed = encoded.withColumn("date_text", date_text).withColumn(
        "source_date", leading_date(F.col("date_text"))
    )
    return parsed.withColumn("fault", error)


def validate_entries(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Flatten nested records with ``explode_entries`` and validate the result with ``validate_reports``."""
    return validate_reports(explode_entries(records), vocabulary)


def validate_nested_records(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``validate_participants``, but an otherwise valid record takes the ``fault`` of its first invalid entry."""
    # Wrap the join key in a struct so that null sequence numbers still match.
    entry_errors = (
        validate_entries(records, vocabulary)
        .filter(F.col("fault").isNotNull())
        .groupBy(
            F.struct("record_seq", F.col("participant_id").alias("id")).alias(
                "of_record"
            )
        )
        .agg(F.min_by("fault", "entry_no").alias("entry_fault"))
    )
    participants = validate_participants(records, vocabulary).withColumn(
        "of_record", F.struct("record_seq", "id")
    )
    validated = participants.join(entry_errors, "of_record", "left")
    return validated.withColumn("fault", F.coalesce("fault", "entry_fault")).drop(
        "of_record", "entry_fault"
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the validated rows whose ``fault`` is null."""
    return validated.filter(F.col("fault").isNull())


def get_latest_participants(validated: DataFrame) -> DataFrame:
    """Return the values and ``record_seq`` of the latest valid record per id. A null ``in_ngrl`` defaults to false."""
    values = F.struct(
        "record_seq",
        "group_cid",
        F.coalesce("in_ngrl", F.lit(False)).alias("in_ngrl"),
        "programme_cid",
    )
    return (
        filter_valid_rows(validated)
        .groupBy("id")
        .agg(F.max(values).alias("latest"))
        .select("id", "latest.*")
    )


def _first_null_error(**error_by_column: str) -> Column:
    return F.coalesce(
        *[
            F.when(F.col(column).isNull(), error)
            for column, error in error_by_column.items()
        ]
    )
