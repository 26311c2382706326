"""Declared schemas of the input tables. Participant IDs and codes are always strings, to preserve leading zeros."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consensa.codes import ANCESTRIES
from consensa.errors import MissingColumnsError

PROPORTION_COLUMNS = {
    ancestry: f"pred_{ancestry}_ancestries" for ancestry in ANCESTRIES
}


def _hospital_feed_schema(date_column: str) -> str:
    return (
        f"participant_id string, ethnos string, {date_column} string, "
        "record_key bigint, provider string, delivered_at timestamp_ntz"
    )


SCHEMAS = {
    "apc": _hospital_feed_schema("admidate"),
    "op": _hospital_feed_schema("apptdate"),
    "ae": _hospital_feed_schema("arrivaldate"),
    "registration": (
        "id bigint, participant_identifiers_id string, ethnicity_id string, event_details_id bigint, subject_id bigint"
    ),
    "event_detail": "id bigint, event_date timestamp_ntz",
    "rare_diseases_subject": "id bigint, message_id bigint",
    "rare_diseases_message": "id bigint, metadata_date timestamp_ntz",
    "sample_stats": (
        "participant_id string, sample_id string, "
        + "".join(f"{column} double, " for column in PROPORTION_COLUMNS.values())
        + "mean_depth double, lab_note string"
    ),
    "participant_record": (
        "record_seq bigint, id string, group_code string, in_ngrl boolean, programme string, "
        "reported_ethnicities array<struct<ethnicity_code: string, source: string, source_date: string>>"
    ),
    "concept": "uid string, concept_code string, codesystem string, description string, supercategory string",
    "participant": "id string, group_cid string, in_ngrl boolean, programme_cid string",
    "reported_ethnicity": "participant_id string, ethnicity_cid string, source_cid string, source_date date",
    "ancestry_concept": "uid string, concept_code string, codesystem string, description string",
    "predicted_ancestry": "participant_id string, ancestry_cid string, prop double",
    "withdrawal": "request_id bigint, participant_id string, requested_at timestamp_ntz",
}

# Informational columns that a load does not require.
DESCRIPTIVE_COLUMNS = (
    "record_key",
    "provider",
    "delivered_at",
    "sample_id",
    "mean_depth",
    "lab_note",
    "supercategory",
    "request_id",
    "requested_at",
)


def require_columns(table_name: str, actual_columns: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` if ``actual_columns`` lacks any non-descriptive column of the table's schema."""
    expected_columns = StructType.fromDDL(SCHEMAS[table_name]).names
    missing_columns = [
        column
        for column in expected_columns
        if column not in (*actual_columns, *DESCRIPTIVE_COLUMNS)
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast external data, such as database rows with numeric IDs and native dates, to the table's declared schema."""
    require_columns(table_name, df.columns)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    padded_df = df.withColumns(
        {name: F.lit(None) for name in schema.names if name not in df.columns}
    )
    return padded_df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )
