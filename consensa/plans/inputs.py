"""Shared input handling for the built-in jobs."""

import atexit
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from consensa.operators import feeds
from consensa.operators.joins import estimate_size_bytes
from consensa.operators.resolve import resolve
from consensa.operators.vocabulary import Vocabulary, with_labels
from consensa.scratch import new_scratch_path
from consensa.session import TASK_BYTES
from consensa.sources.tables import Tables
from consensa.store import Store
from consensa.store.database import Database
from consensa.store.tables import SEED_TABLES

AnyDatabase = TypeVar("AnyDatabase", bound=Database)

_MIN_BUCKET_BYTES = 512 * 1024
_MAX_STATE_BYTES = 64 * 1024 * 1024
_MAX_BUCKETS = 100_000

_retained_databases: list[Database] = []


class Inputs(Tables):
    """Reader for a folder of input tables, with the derived DataFrames that many jobs share."""

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self.read("concept"))

    def taxonomy(self) -> DataFrame:
        """Return the label and super-category of each ethnicity code."""
        return self.vocabulary.taxonomy()

    def reports(self) -> DataFrame:
        """Return the stored reports with concept keys decoded to codes."""
        return self.vocabulary.decode_reports(self.read("reported_ethnicity"))

    def resolved(self) -> DataFrame:
        """Return the ``best_ethnicity_code`` of each participant who has reports."""
        return resolve(self.reports())

    def resolved_with_labels(self) -> DataFrame:
        """Return ``resolved`` with each code's label and super-category added."""
        return with_labels(self.resolved(), self.taxonomy(), "best_ethnicity_code")

    def visits(self) -> DataFrame:
        """Return all rows of the three hospital feeds."""
        return feeds.read_hospital_visits(self.read)

    def records(self) -> DataFrame:
        """Return the ethnicity records of all five feeds."""
        return feeds.read_all_records(self.read)

    def labelled_records(self) -> DataFrame:
        """Return ``records`` with each code's label and super-category added."""
        return with_labels(self.records(), self.taxonomy())

    def partitions_for(self, *table_names: str, largest: int = _MAX_STATE_BYTES) -> int:
        """Return a state partition count: up to one per core, or more if partitions would exceed ``largest`` bytes."""
        size_bytes = sum(estimate_size_bytes(self.read(name)) for name in table_names)
        parallelism = min(
            math.ceil(size_bytes / _MIN_BUCKET_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        return min(max(1, parallelism, math.ceil(size_bytes / largest)), _MAX_BUCKETS)

    def buckets_for(self, *table_names: str) -> int:
        """Return the bucket count for a store of these tables. A merge sorts each bucket in a single task."""
        return self.partitions_for(*table_names, largest=TASK_BYTES)

    def whole_vocabulary(self) -> DataFrame:
        """Return the union of the base and ancestry concepts, for a store that also holds predicted ancestries."""
        return feeds.union_by_name(
            [self.read("concept"), self.read("ancestry_concept")]
        )

    def copy_store(
        self,
        *incoming_tables: str,
        participants: bool = True,
        reports: bool = True,
        ancestry: bool = False,
    ) -> Store:
        """Create a scratch copy of this folder's store, sized to also hold ``incoming_tables``."""
        include_role = {
            "concepts": True,
            "participants": participants,
            "reports": reports,
        }
        tables_to_copy = {
            role: table.name
            for role, table in SEED_TABLES.items()
            if include_role[role]
        }
        num_buckets = self.buckets_for(*incoming_tables, *tables_to_copy.values())
        seed_dfs = {role: self.read(name) for role, name in tables_to_copy.items()}
        if ancestry:
            seed_dfs |= {
                "concepts": self.whole_vocabulary(),
                "ancestry": self.read("predicted_ancestry"),
            }
        return Store.create(
            self.spark,
            generate_scratch_name(),
            new_scratch_path(self.spark, "store"),
            num_buckets,
            **seed_dfs,
        )


def retain_database(database: AnyDatabase) -> AnyDatabase:
    """Retain a scratch database until ``drop_lasting`` runs, so results can be read from it without being copied."""
    _retained_databases.append(database)
    return database


@atexit.register
def drop_lasting() -> None:
    """Drop all retained databases. Runs at exit; when using a metastore, call it before stopping the session."""
    while _retained_databases and SparkSession.getActiveSession():
        _retained_databases.pop().drop()


@contextmanager
def dropping(database: AnyDatabase) -> Iterator[AnyDatabase]:
    """Drop a scratch database when the ``with`` block exits. Results needed afterwards must be materialised."""
    try:
        yield database
    finally:
        database.drop()


def generate_scratch_name() -> str:
    """Generate a unique name for a scratch database."""
    return f"consensa_scratch_{uuid.uuid4().hex[:12]}"
