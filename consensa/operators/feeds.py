"""Normalise the three hospital feeds and the two registries to a common schema."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.functions.dates import leading_date
from consensa.functions.ethnicity import is_legacy


@dataclass(frozen=True)
class HospitalFeed:
    """A hospital feed's table name, date column, tag in reports and source code in the store."""

    table: str
    date_column: str
    tag: str
    source: str


ADMISSIONS = HospitalFeed("apc", "admidate", "HES_APC", "hes_apc")
OUTPATIENTS = HospitalFeed("op", "apptdate", "HES_OP", "hes_op")
EMERGENCIES = HospitalFeed("ae", "arrivaldate", "HES_AE", "hes_ae")
HOSPITAL_FEEDS = (ADMISSIONS, OUTPATIENTS, EMERGENCIES)

CANCER_TAG = "DAMS_CA"
RARE_DISEASE_TAG = "DAMS_RD"

# Maps each tag to its source code in the store, which does not distinguish between the two registries.
STORE_SOURCE_BY_TAG = {feed.tag: feed.source for feed in HOSPITAL_FEEDS} | {
    CANCER_TAG: "dams",
    RARE_DISEASE_TAG: "dams",
}
SOURCE_TAGS = tuple(sorted(STORE_SOURCE_BY_TAG))

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Registry:
    """The registration table and the related tables that supply its dates."""

    registration: DataFrame
    event_detail: DataFrame
    rare_diseases_subject: DataFrame
    rare_diseases_message: DataFrame

    @classmethod
    def read(cls, read_table: TableReader) -> Self:
        """Read the four registry tables by name."""
        return cls(*[read_table(field.name) for field in fields(cls)])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalise_visits(df: DataFrame, feed: HospitalFeed) -> DataFrame:
    """Map a hospital feed to the common schema, with ``date_text``, ``source_date``, ``feed`` and ``source``."""
    return df.withColumnRenamed(feed.date_column, "date_text").withColumns(
        {
            "source_date": leading_date(F.col("date_text")),
            "feed": F.lit(feed.table),
            "source": F.lit(feed.tag),
        }
    )


def read_hospital_visits(read_table: TableReader) -> DataFrame:
    """Read, normalise and union the three hospital feeds."""
    return union_by_name(
        normalise_visits(read_table(feed.table), feed) for feed in HOSPITAL_FEEDS
    )


def build_hospital_records(visits: DataFrame) -> DataFrame:
    """Convert visits to ethnicity records, keeping duplicates. Drop null and one-digit codes from admissions only."""
    filtered = visits.filter(
        (F.col("feed") != ADMISSIONS.table) | ~is_legacy(F.col("ethnos"))
    )
    return filtered.select(
        "participant_id", F.col("ethnos").alias("ethnicity_id"), "source_date", "source"
    )


def build_registration_records(registry: Registry, num_salts: int = 1) -> DataFrame:
    """Return distinct registrations, dated by the event (cancer) or the subject's message (rare disease).

    Each join input is first reduced to distinct keys and dates. This prevents fan-out from duplicates and forces a new
    shuffle on both sides, which lets adaptive query execution (AQE) split skewed join keys. The tables may be streams,
    which do not support AQE; they use salting to spread each join key over ``num_salts`` tasks instead.
    """

    def select_dates(
        parents: DataFrame, join_key: str, timestamp_col: str
    ) -> DataFrame:
        return parents.select(
            F.col("id").alias(join_key),
            F.col(timestamp_col).cast("date").alias("source_date"),
        )

    def build_records(join_key: str, dates: DataFrame, tag: str) -> DataFrame:
        participant_id = F.col("participant_identifiers_id").alias("participant_id")
        registrations = registry.registration.select(
            participant_id, "ethnicity_id", join_key
        )
        return _join_parents(registrations, join_key, dates, num_salts).withColumn(
            "source", F.lit(tag)
        )

    event_dates = select_dates(registry.event_detail, "event_details_id", "event_date")
    message_dates = select_dates(
        registry.rare_diseases_message, "message_id", "metadata_date"
    )
    subjects = registry.rare_diseases_subject.select(
        F.col("id").alias("subject_id"), "message_id"
    )
    cancer = build_records("event_details_id", event_dates, CANCER_TAG)
    rare_disease = build_records(
        "subject_id",
        _join_parents(subjects, "message_id", message_dates, num_salts),
        RARE_DISEASE_TAG,
    )
    return cancer.unionByName(rare_disease).distinct()


def read_all_records(read_table: TableReader) -> DataFrame:
    """Read all five feeds as records of ``participant_id``, ``ethnicity_id``, ``source_date`` and ``source``."""
    return union_by_name(
        [
            build_hospital_records(read_hospital_visits(read_table)),
            build_registration_records(Registry.read(read_table)),
        ]
    )


def _join_parents(
    children: DataFrame, join_key: str, parents: DataFrame, num_salts: int
) -> DataFrame:
    """Deduplicate both sides, inner join them on ``join_key`` and drop the key. Salt the join if ``num_salts`` > 1."""
    children, parents = (
        df.filter(F.col(join_key).isNotNull()).distinct() for df in (children, parents)
    )
    if num_salts == 1:
        return children.join(parents, join_key).drop(join_key)
    children = children.withColumn(
        "salt", F.pmod(F.hash(*children.columns), F.lit(num_salts))
    )
    parents = parents.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return children.join(parents, [join_key, "salt"]).drop(join_key, "salt")
