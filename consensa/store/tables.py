"""Table schemas and constraints for a store."""

from consensa.operators.integrity import ForeignKey
from consensa.operators.vocabulary import NATURAL_KEY
from consensa.store.database import Table

CONCEPTS = Table(
    "concept",
    {
        "uid": "string",
        "concept_code": "string",
        "codesystem": "string",
        "description": "string",
    },
    key=NATURAL_KEY,
    small=True,
)
PARTICIPANTS = Table(
    "participant",
    {
        "id": "string",
        "group_cid": "string",
        "in_ngrl": "boolean",
        "programme_cid": "string",
    },
    key=("id",),
    mutable=True,
)
REPORTS = Table(
    "reported_ethnicity",
    {
        "participant_id": "string",
        "ethnicity_cid": "string",
        "source_cid": "string",
        "source_date": "date",
    },
    key=("participant_id", "ethnicity_cid", "source_cid", "source_date"),
)
ANCESTRY = Table(
    "predicted_ancestry",
    {"participant_id": "string", "ancestry_cid": "string", "prop": "decimal(38, 18)"},
)

CORE_TABLES = (CONCEPTS, PARTICIPANTS, REPORTS, ANCESTRY)
# Tables that a new store can be seeded with, keyed by the name of the argument that supplies their rows.
SEED_TABLES = {"concepts": CONCEPTS, "participants": PARTICIPANTS, "reports": REPORTS}
RESOLVED_VIEW = "vw_participant_ethnicity"
CORE_OBJECTS = (*(table.name for table in CORE_TABLES), RESOLVED_VIEW)

FOREIGN_KEYS = (
    ForeignKey(PARTICIPANTS.name, "group_cid", CONCEPTS.name, "uid"),
    ForeignKey(PARTICIPANTS.name, "programme_cid", CONCEPTS.name, "uid"),
    ForeignKey(REPORTS.name, "participant_id", PARTICIPANTS.name, "id"),
    ForeignKey(REPORTS.name, "ethnicity_cid", CONCEPTS.name, "uid"),
    ForeignKey(REPORTS.name, "source_cid", CONCEPTS.name, "uid"),
    ForeignKey(ANCESTRY.name, "participant_id", PARTICIPANTS.name, "id"),
    ForeignKey(ANCESTRY.name, "ancestry_cid", CONCEPTS.name, "uid"),
)
# All other columns of the core tables are NOT NULL.
OPTIONAL_COLUMNS = ("description", "group_cid", "in_ngrl")

# The auxiliary tables below are created lazily by the first job that needs them.

# Rejected input rows, stored as JSON with the number of copies from each origin (for example, one micro-batch).
# Loads without an origin share the empty origin, so rerunning such a load does not double-count.
QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        "reason": "string",
        "record": "string",
        "participant_id": "string",
        "origin": "string",
        "n_copies": "bigint",
    },
    key=("origin", "feed", "reason", "record"),
)
QUARANTINE_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# The highest submission sequence number among the records applied to each participant.
APPLIED_RECORDS = Table(
    "applied_record",
    {"id": "string", "record_seq": "bigint"},
    key=("id",),
    mutable=True,
)
# The load outcome of each hospital feed delivery.
DELIVERIES = Table(
    "delivery",
    {
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "n_rows": "bigint",
        "n_bad": "bigint",
        "committed": "boolean",
        "n_inserted": "bigint",
    },
    key=("feed", "delivered_at"),
    mutable=True,
    small=True,
)
# A materialised copy of the resolution view, and the change log written by each refresh.
RESOLVED = Table(
    "resolved_ethnicity",
    {"participant_id": "string", "best_ethnicity_code": "string"},
    key=("participant_id",),
    mutable=True,
)
RESOLVED_CHANGES = Table(
    "resolved_ethnicity_change",
    {
        "participant_id": "string",
        "old_code": "string",
        "new_code": "string",
        "as_of_version": "bigint",
    },
)
# Tables maintained by the streaming jobs.
CURRENT_CODES = Table(
    "current_code",
    {"participant_id": "string", "best_ethnicity_code": "string"},
    key=("participant_id",),
    mutable=True,
)
MONTHLY_COUNTS = Table(
    "monthly_count",
    {
        "source": "string",
        "visit_month": "date",
        "ethnicity_supercat": "string",
        "n_records": "bigint",
    },
    key=("source", "visit_month", "ethnicity_supercat"),
    mutable=True,
    small=True,
)
CONFLICT_ALERTS = Table(
    "conflict_alert",
    {
        "participant_id": "string",
        "codes": "string",
        "conflict_date": "date",
        "last_date": "date",
    },
    key=("participant_id",),
    mutable=True,
)

# Tables in which each row belongs to one participant.
PERSONAL_DATA_TABLES = (
    PARTICIPANTS,
    REPORTS,
    ANCESTRY,
    QUARANTINE,
    APPLIED_RECORDS,
    RESOLVED,
    RESOLVED_CHANGES,
    CURRENT_CODES,
    CONFLICT_ALERTS,
)
ALL_TABLES = (CONCEPTS, DELIVERIES, MONTHLY_COUNTS, *PERSONAL_DATA_TABLES)


def get_participant_id_column(table: Table) -> str:
    """Return the name of the participant id column for one of the ``PERSONAL_DATA_TABLES``."""
    return "id" if "id" in table.types else "participant_id"
