"""A catalog database of Parquet tables with atomic, versioned loads.

Parquet tables have no transactions, so this follows the write-then-publish pattern of warehouse loads:

* Each table ``t`` stores its rows in ``t_rows``, one partition per load. Existing partitions are never rewritten.
* The table ``load_log`` has one row per version, which lists the loads that make up each table.
* The view ``t`` exposes only the listed loads, so rows stay invisible until their load is committed.
* A load commits by adding its log row as the partition ``version = n + 1``. The catalog adds a partition atomically
  and rejects duplicates, so all of a load's tables become visible at once and no commit can overwrite another.
* Concurrency is optimistic: a load whose version is already taken commits on top of the latest version if the
  concurrent loads wrote different tables, and otherwise has to be retried.
"""

import logging
import random
import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.errors import (
    ConcurrentLoadError,
    ConsensaError,
    StoreExistsError,
    StoreNotFoundError,
)
from consensa.functions.lists import sql_literal
from consensa.scratch import is_cluster

LOG = logging.getLogger(__name__)

_BUCKETS_PROPERTY = "consensa.buckets"
_MAX_ATTEMPTS = 10
# Prefix shared by the ids of all loads created by this process.
_OWN_LOADS = f"load-{uuid.uuid4().hex[:12]}-"

ProgressCallback = Callable[[str], None]
# Filters a table on its first key column, returning a superset of the rows that a merge can match.
Prefilter = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns with their SQL types, and its key.

    In a ``mutable`` table a newer row supersedes an older one with the same key. A keyed table is bucketed by the full
    key, unless it is ``small``: a merge then shuffles only the incoming rows, and no single value can skew a bucket.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    mutable: bool = False
    small: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def bucketed(self) -> bool:
        return bool(self.key) and not self.small


@dataclass(frozen=True)
class Database:
    """A handle to a versioned database. Use ``create`` or ``open`` to get an instance."""

    spark: SparkSession
    name: str
    location: str
    buckets: int
    # Versions are immutable, so recent snapshots are cached to avoid rereading the log.
    _last_seen: deque = field(
        default_factory=lambda: deque(maxlen=2), init=False, repr=False, compare=False
    )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        root: str | None = None,
        buckets: int | None = None,
    ) -> Self:
        """Create an empty database in a new directory under ``root``, by default Spark's warehouse.

        ``buckets`` cannot be changed later and sets the parallelism of merges.
        """
        _validate_store_name(name)
        # Always use a new directory, so that dropping the database cannot delete unrelated files.
        location = f"{root or _get_warehouse_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not _try_create(
            spark, f"CREATE DATABASE {name} LOCATION {sql_literal(location)}"
        ):
            raise StoreExistsError(f"{name} exists already")
        spark.sql(
            f"""CREATE TABLE {name}.load_log (
                    label string, committed_at timestamp, base_version bigint, loads map<string, array<string>>,
                    version bigint)
                USING parquet PARTITIONED BY (version) TBLPROPERTIES ('{_BUCKETS_PROPERTY}' = '{buckets:d}')"""
        )
        return cls(spark, name, location, buckets)

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> Self:
        """Open an existing database. Raise ``StoreNotFoundError`` if it is missing or was not made by ``create``."""
        _validate_store_name(name)
        if spark.catalog.tableExists(f"{name}.load_log"):
            properties = dict(
                spark.sql(f"SHOW TBLPROPERTIES {name}.load_log").collect()
            )
            if _BUCKETS_PROPERTY in properties:
                location = spark.catalog.getDatabase(name).locationUri
                return cls(spark, name, location, int(properties[_BUCKETS_PROPERTY]))
        raise StoreNotFoundError(f"there is no store named {name}")

    def drop(self) -> None:
        """Drop the database with its views, its tables and their data."""
        self.spark.sql(f"DROP DATABASE {self.name} CASCADE")

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(f"{self.name}.{table.name}")

    def ensure(self, *tables: Table) -> None:
        """Create any of ``tables`` that do not exist yet. Safe to call from concurrent loads."""
        for table in tables:
            if not self.has(table):
                _try_create(self.spark, self._table_definition(table))
                _try_create(self.spark, self._view_definition(table))

    def rows_of(self, table_name: str) -> str:
        """Return the qualified name of the backing table that stores the rows of all loads."""
        return f"{self.name}.{table_name}_rows"

    def select_current(self, table: Table, load_filter: str) -> str:
        """Build a query for the current rows of the loads matching ``load_filter``, including their ``load_id``."""
        columns = [*table.columns, "load_id"]
        from_clause = f"FROM {self.rows_of(table.name)} WHERE {load_filter}"
        if not table.mutable:
            return f"SELECT {', '.join(columns)} {from_clause}"
        latest_exprs = [
            name if name in table.key else f"max_by({name}, base_version) AS {name}"
            for name in columns
        ]
        return f"SELECT {', '.join(latest_exprs)} {from_clause} GROUP BY {', '.join(table.key)}"

    def history(self) -> DataFrame:
        """Return one row per ``version``, with its ``label``, commit time, ``base_version`` and active loads."""
        return self.spark.table(f"{self.name}.load_log")

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables as of ``version``, by default the latest. Later loads do not affect it."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {})
        for cached in list(self._last_seen):
            if cached.version == version:
                return cached
        log_entry = (
            self.history().filter(F.col("version") == version).select("loads").first()
        )
        if log_entry is None:
            raise StoreNotFoundError(f"{self.name} has no version {version}")
        return self._remember(Snapshot(self, version, log_entry.loads))

    def apply(
        self,
        label: str,
        stage: Callable[["Load"], None],
        progress: ProgressCallback | None = None,
    ) -> "Snapshot":
        """Run ``stage`` as one load and commit it, retrying on the latest snapshot after a write conflict.

        ``progress`` is called with the name of each table as soon as the load has written it.
        """
        for attempt in range(_MAX_ATTEMPTS):
            load = Load(self.snapshot(), label, progress)
            stage(load)
            try:
                return self._remember(load.commit())
            except ConcurrentLoadError:
                LOG.info(
                    "%s: '%s' was overtaken by another load and starts again",
                    self.name,
                    label,
                )
                load.discard()
                time.sleep(random.uniform(0, 0.1 * 2**attempt))
        raise ConcurrentLoadError(
            f"'{label}' was overtaken {_MAX_ATTEMPTS} times in a row"
        )

    def compact(self, *tables: Table, spare: int = 0) -> "Snapshot":
        """Rewrite each table as a single load, dropping superseded rows. The data visible to readers is unchanged.

        The oldest ``spare`` loads are left as they are, to avoid copying the bulk of a table.
        """

        def stage(load: Load) -> None:
            for table in tables:
                load_ids = load.base.loads.get(table.name, ())
                if len(load_ids) > spare + 1:
                    to_compact = Snapshot(
                        self, load.base.version, {table.name: load_ids[spare:]}
                    )
                    load.replace(table, to_compact.read(table), kept=load_ids[:spare])

        return self.apply("compaction", stage)

    def unused_loads(self, table: Table) -> list[str]:
        """Return the ids of inactive loads that have rows in ``table``: replaced, aborted or still running."""
        return sorted(
            load_id for load_id, _ in self._partitions_outside(self.snapshot(), table)
        )

    def erase_replaced(self, table: Table, snapshot: "Snapshot") -> list[str]:
        """Drop the partitions that can no longer become active, given that ``snapshot`` fully replaced ``table``.

        Only partitions written by this process are dropped. Return the DROP PARTITION statements for the others.
        """
        pending_statements = []
        for load_id, base_version in self._partitions_outside(snapshot, table):
            if base_version < snapshot.version:
                statement = _drop_partition_sql(
                    self.rows_of(table.name), load_id, base_version
                )
                if load_id.startswith(_OWN_LOADS):
                    self.spark.sql(statement)
                else:
                    pending_statements.append(statement)
        return pending_statements

    def _partitions_outside(
        self, snapshot: "Snapshot", table: Table
    ) -> list[tuple[str, int]]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.rows_of(table.name)}").collect()
        partitions = [
            re.fullmatch(r"load_id=(.+)/base_version=(\d+)", row.partition).groups()
            for row in rows
        ]
        return [
            (load_id, int(base))
            for load_id, base in partitions
            if load_id not in snapshot.loads.get(table.name, ())
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search from the newest cached one.

        Versions are contiguous, so there is no need to list the whole log.
        """
        version = max((cached.version for cached in list(self._last_seen)), default=0)
        step = 1
        while step:
            if _has_partition(
                self.spark, f"{self.name}.load_log", f"version = {version + step}"
            ):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _table_definition(self, table: Table) -> str:
        columns = ", ".join(
            f"{column} {sql_type}" for column, sql_type in table.types.items()
        )
        key = ", ".join(table.key)
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            if table.bucketed
            else ""
        )
        # Dynamic partition overwrite gives each write its own staging directory, allowing concurrent writes to a table.
        return f"""CREATE TABLE {self.rows_of(table.name)} ({columns}, load_id string, base_version bigint)
                   USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                   PARTITIONED BY (load_id, base_version) {bucket_spec}"""

    def _view_definition(self, table: Table) -> str:
        active_loads_sql = (
            f"(SELECT max_by(loads['{table.name}'], version) FROM {self.name}.load_log)"
        )
        current_sql = self.select_current(
            table, f"array_contains({active_loads_sql}, load_id)"
        )
        return f"CREATE VIEW {self.name}.{table.name} AS SELECT {', '.join(table.columns)} FROM ({current_sql})"

    def _remember(self, snapshot: "Snapshot") -> "Snapshot":
        self._last_seen.append(snapshot)
        return snapshot


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the database at one version."""

    database: Database
    version: int
    loads: Mapping[str, Sequence[str]]

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this version."""
        return self._read_with_loads(table).drop("load_id")

    def read_marked(self, table: Table, since: int | None = None) -> DataFrame:
        """Read the table with an ``is_new`` flag on rows written after version ``since``, by default the previous one.

        Unless the table is mutable, filtering on the flag prunes partitions. Rows rewritten by compaction count as new.
        """
        previous_ids = self.database.snapshot(
            self.version - 1 if since is None else since
        ).loads.get(table.name, ())
        new_ids = sorted(set(self.loads.get(table.name, ())) - set(previous_ids))
        return self._read_with_loads(table).select(
            *table.columns, F.col("load_id").isin(new_ids).alias("is_new")
        )

    def _read_with_loads(self, table: Table) -> DataFrame:
        if not self.loads.get(table.name):
            types = {**table.types, "load_id": "string"}
            columns = [
                F.lit(None).cast(sql_type).alias(column)
                for column, sql_type in types.items()
            ]
            return self.database.spark.range(0).select(*columns).limit(0)
        load_ids_sql = ", ".join(map(sql_literal, self.loads[table.name]))
        return self.database.spark.sql(
            self.database.select_current(table, f"load_id IN ({load_ids_sql})")
        )


class Load:
    """A multi-table transaction, staged on top of the snapshot ``base``. Each table may be written only once."""

    def __init__(
        self, base: Snapshot, label: str, progress: ProgressCallback | None = None
    ):
        self.base = base
        self.label = label
        self._database = base.database
        self._progress = progress
        self._id = f"{_OWN_LOADS}{uuid.uuid4().hex[:12]}"
        # Maps each table written by this load to its active load ids after the commit.
        self._written: dict[str, list[str]] = {}

    def absent(
        self, table: Table, rows: DataFrame, prefilter: Prefilter | None = None
    ) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. ``rows`` must have unique keys."""
        return self._by_bucket(table, rows).join(
            self._stored(table, prefilter), list(table.key), "left_anti"
        )

    def beside_stored(
        self, table: Table, rows: DataFrame, prefilter: Prefilter | None = None
    ) -> DataFrame:
        """Left join the table's current values onto ``rows`` as a ``stored`` struct. ``rows`` must have unique keys."""
        stored_df = self._stored(table, prefilter).select(
            *table.key, F.struct(*table.values).alias("stored")
        )
        return self._by_bucket(table, rows).join(stored_df, list(table.key), "left")

    def insert(
        self, table: Table, rows: DataFrame, prefilter: Prefilter | None = None
    ) -> None:
        """Insert only the rows whose key is not in the table, so that the load is idempotent."""
        self.append(table, self.absent(table, rows, prefilter))

    def upsert(
        self, table: Table, rows: DataFrame, prefilter: Prefilter | None = None
    ) -> None:
        """Upsert ``rows``, which must have unique keys, into a mutable table. Only new or changed rows are written."""
        joined_df = self.beside_stored(table, rows, prefilter)
        self.append(
            table,
            joined_df.filter(~F.struct(*table.values).eqNullSafe(F.col("stored"))),
        )

    def replace(self, table: Table, rows: DataFrame, kept: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``, retaining only the loads listed in ``kept``."""
        self._write(table, rows, kept)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` without reading the table. In a mutable table they supersede rows with the same key."""
        self._write(table, rows, kept=self.base.loads.get(table.name, ()))
        if not _has_partition(
            self._database.spark,
            self._database.rows_of(table.name),
            f"load_id = '{self._id}'",
        ):
            self._written[table.name].remove(self._id)

    def staged(self, base: Snapshot | None = None) -> Snapshot:
        """Return the snapshot that would result from committing this load's writes so far."""
        base = base or self.base
        return Snapshot(
            self._database, base.version + 1, {**base.loads, **self._written}
        )

    def commit(self) -> Snapshot:
        """Publish all staged writes, or raise ``ConcurrentLoadError`` if another load changed one of the same tables."""
        head = self.base
        while not self._publishes(self.staged(head)):
            head = self._database.snapshot()
            conflicts = [
                name
                for name in self._written
                if head.loads.get(name) != self.base.loads.get(name)
            ]
            if conflicts:
                raise ConcurrentLoadError(
                    f"another load has changed {', '.join(conflicts)}"
                )
        LOG.info(
            "%s: committed '%s' as version %d",
            self._database.name,
            self.label,
            head.version + 1,
        )
        return self.staged(head)

    def discard(self) -> None:
        """Drop the partitions written by this load after a failed commit."""
        for name in self._written:
            self._database.spark.sql(
                _drop_partition_sql(
                    self._database.rows_of(name), self._id, self.base.version
                )
            )

    def _write(self, table: Table, rows: DataFrame, kept: Sequence[str]) -> None:
        if table.name in self._written:
            raise ValueError(f"this load has written {table.name} already")
        rows = rows.select(*table.columns)
        if table.bucketed:
            # The bucketed writer's own sort hashes both keys in every comparison. Pre-sorting avoids nearly all of those
            # comparisons, and the observe() in between stops Spark from collapsing the two sorts into the slow one.
            rows = self._by_bucket(table, rows).sortWithinPartitions(*table.key)
        rows = rows.observe(f"{table.name}_written", F.count("*").alias("n_rows"))
        rows.sparkSession.sql(
            f"""INSERT OVERWRITE {self._database.rows_of(table.name)} PARTITION (load_id = '{self._id}', base_version)
                SELECT *, {self.base.version} FROM {{rows}}""",
            rows=rows,
        )
        self._written[table.name] = [*kept, self._id]
        if self._progress:
            self._progress(table.name)

    def _publishes(self, snapshot: Snapshot) -> bool:
        """Try to add ``snapshot`` to the load log. Return False if another load has already committed its version."""
        database = self._database
        entry_path = (
            f"{database.location}/load_log/{snapshot.version}-{uuid.uuid4().hex[:16]}"
        )
        loads_sql = ", ".join(
            f"{sql_literal(name)}, {sql_literal(ids)}"
            for name, ids in snapshot.loads.items()
        )
        database.spark.range(1, numPartitions=1).select(
            F.lit(self.label).alias("label"),
            F.current_timestamp().alias("committed_at"),
            F.lit(self.base.version).cast("long").alias("base_version"),
            F.expr(f"map({loads_sql})")
            .cast("map<string, array<string>>")
            .alias("loads"),
        ).write.parquet(entry_path)
        partition_spec = f"PARTITION (version = {snapshot.version}) LOCATION {sql_literal(entry_path)}"
        added = _try_create(
            database.spark, f"ALTER TABLE {database.name}.load_log ADD {partition_spec}"
        )
        # If the metastore client retries after a lost response, the retry conflicts with its own first attempt.
        return added or database.snapshot(snapshot.version) == snapshot

    def _stored(self, table: Table, prefilter: Prefilter | None) -> DataFrame:
        stored_df = (
            prefilter(self.base.read(table), table.key[0])
            if prefilter
            else self.base.read(table)
        )
        # Force a sort-merge join: sorted keys compress so well that Spark would otherwise broadcast a large table.
        return stored_df.hint("merge") if table.bucketed else stored_df

    def _by_bucket(self, table: Table, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's buckets. Spark skips the shuffle if they already match."""
        return (
            rows.repartition(self._database.buckets, *table.key)
            if table.bucketed
            else rows
        )


def _try_create(spark: SparkSession, statement: str) -> bool:
    """Run a DDL statement that creates a catalog object. Return False if the object already exists."""
    try:
        spark.sql(statement)
    except AnalysisException as error:
        if (error.getCondition() or "").endswith(("ALREADY_EXISTS", "ALREADY_EXIST")):
            return False
        raise
    return True


def _has_partition(spark: SparkSession, table: str, condition: str) -> bool:
    return bool(spark.sql(f"SHOW PARTITIONS {table} PARTITION ({condition})").collect())


def _drop_partition_sql(table: str, load_id: str, base_version: int) -> str:
    partition_spec = f"load_id = {sql_literal(load_id)}, base_version = {base_version}"
    return f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_spec})"


def _get_warehouse_dir(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    # The default warehouse is a local spark-warehouse directory on the machine that submits the job.
    if is_cluster(spark) and re.fullmatch("file:.*/spark-warehouse/?", warehouse_dir):
        raise ConsensaError(
            "give the store a root, or set spark.sql.warehouse.dir, that every executor can reach"
        )
    return warehouse_dir


def _validate_store_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a store's name must be letters, digits and underscores, not {name!r}"
        )
