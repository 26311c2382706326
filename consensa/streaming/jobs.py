"""Streaming jobs. Each streams from a table directory, resumes from its runner's checkpoint and returns the query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from consensa.operators import feeds
from consensa.operators.feeds import ADMISSIONS, OUTPATIENTS, HospitalFeed
from consensa.operators.observations import distinct_observations
from consensa.operators.vocabulary import Vocabulary
from consensa.sources.tables import Tables
from consensa.store import Store, loads
from consensa.store.database import Database
from consensa.store.tables import (
    APPLIED_RECORDS,
    CONFLICT_ALERTS,
    CURRENT_CODES,
    MONTHLY_COUNTS,
    PARTICIPANTS,
    QUARANTINE,
    REPORTS,
)
from consensa.streaming import live
from consensa.streaming.runner import Runner

LINK_SALTS = 8


def load_hospital_feed(
    tables: Tables, store: Store, runner: Runner, feed: HospitalFeed = ADMISSIONS
) -> StreamingQuery:
    """Merge a hospital feed into a store as it arrives.

    Each micro-batch runs as a regular load, so replays are idempotent. Deduplication happens against the store, so the
    query itself is stateless.
    """

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        load_result = loads.load_hospital_feed(store, batch_df, feed, origin=batch_key)
        runner.tidy(load_result.snapshot, PARTICIPANTS, REPORTS, QUARANTINE)

    return runner.for_each_batch(tables.stream(feed.table), merge_batch)


def load_nested_records(tables: Tables, store: Store, runner: Runner) -> StreamingQuery:
    """Upsert nested records into a store. They may arrive out of order; older records never overwrite newer ones."""

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        tables.require_in_files("participant_record", "in_ngrl", batch_df)
        load_result = loads.load_nested_records(
            store, batch_df.drop("file"), in_sequence=True, origin=batch_key
        )
        runner.tidy(
            load_result.snapshot, PARTICIPANTS, REPORTS, QUARANTINE, APPLIED_RECORDS
        )

    return runner.for_each_batch(
        tables.stream("participant_record", with_file=True), merge_batch
    )


def keep_current_codes(
    tables: Tables, database: Database, runner: Runner
) -> StreamingQuery:
    """Maintain the ``current_code`` table from a stream of encoded reports."""
    reports_df = Vocabulary(tables.read("concept")).decode_reports(
        tables.stream("reported_ethnicity")
    )
    return runner.keep_current(live.current_codes(reports_df), database, CURRENT_CODES)


def keep_monthly_counts(
    tables: Tables, database: Database, runner: Runner
) -> StreamingQuery:
    """Maintain the ``monthly_count`` table from the three hospital feeds."""
    records_df = feeds.build_hospital_records(feeds.read_hospital_visits(tables.stream))
    counts_df = live.monthly_counts(
        records_df, Vocabulary(tables.read("concept")).taxonomy()
    )
    return runner.keep_current(counts_df, database, MONTHLY_COUNTS)


def keep_conflict_alerts(
    tables: Tables, database: Database, runner: Runner
) -> StreamingQuery:
    """Maintain the ``conflict_alert`` table from the three hospital feeds."""
    alerts_df = live.conflict_alerts(feeds.read_hospital_visits(tables.stream))
    return runner.keep_current(alerts_df, database, CONFLICT_ALERTS)


def append_observations(
    tables: Tables, output: str, runner: Runner, feed: HospitalFeed = OUTPATIENTS
) -> StreamingQuery:
    """Deduplicate the valid observations of a hospital feed and append them to ``output``."""
    return runner.append_to(
        distinct_observations(tables.stream(feed.table), feed), output
    )


def append_registrations(
    tables: Tables, output: str, runner: Runner, salts: int = LINK_SALTS
) -> StreamingQuery:
    """Append each dated registration to ``output`` once its form and all the rows that supply its date have arrived.

    The join is salted: forms with the same join key are spread over ``salts`` tasks, at the cost of replicating each
    date row that many times. The salt is part of the state key, so ``salts`` must not change for a given checkpoint.
    """
    return runner.append_to(
        feeds.build_registration_records(feeds.Registry.read(tables.stream), salts),
        output,
    )
