"""Inspect and reprocess quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.functions.ethnicity import tidied
from consensa.operators.feeds import ADMISSIONS, HospitalFeed
from consensa.operators.screening import validate_visits, filter_valid_rows
from consensa.sources.schemas import SCHEMAS
from consensa.store.database import Snapshot
from consensa.store.loads import LoadResult, load_hospital_feed
from consensa.store.store import Store
from consensa.store.tables import QUARANTINE, QUARANTINE_JSON_OPTIONS


def summarise_quarantine(snapshot: Snapshot) -> DataFrame:
    """Count quarantined rows by feed and reason: ``n_distinct`` excludes duplicates and ``n_rows`` includes them."""
    by_reason = snapshot.read(QUARANTINE).groupBy("feed", "reason")
    return by_reason.agg(
        F.count_distinct("record").alias("n_distinct"),
        F.sum("n_copies").alias("n_rows"),
    )


def read_quarantined_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Return an input table's distinct quarantined rows in its original schema, plus a ``reason`` column."""
    quarantined_df = (
        snapshot.read(QUARANTINE)
        .filter(F.col("feed") == table)
        .select("reason", "record")
        .distinct()
    )
    return quarantined_df.withColumn(
        "row", F.from_json("record", SCHEMAS[table], QUARANTINE_JSON_OPTIONS)
    ).select("row.*", "reason")


def load_repaired(store: Store, feed: HospitalFeed = ADMISSIONS) -> LoadResult:
    """Load quarantined rows that are valid once their code is normalised, or whose code is now in the vocabulary.

    The rows stay in quarantine as an audit trail of what was delivered.
    """
    normalised_df = (
        read_quarantined_rows(store.snapshot(), feed.table)
        .drop("reason")
        .withColumn("ethnos", tidied(F.col("ethnos")))
    )
    valid_df = filter_valid_rows(
        validate_visits(normalised_df, store.vocabulary(), feed)
    ).select(*normalised_df.columns)
    return load_hospital_feed(store, valid_df, feed, strict=True)
