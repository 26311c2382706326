"""Streaming query startup and sinks."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from consensa.session import session_settings
from consensa.store.database import Database, Snapshot, Table

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# State is never evicted and would outgrow the heap, so use RocksDB unless the session configures a provider.
_ROCKSDB_STATE_SETTINGS = {
    _PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query with a given checkpoint location and trigger.

    ``checkpoint`` must be a durable directory on shared storage, used only by this query. ``every`` is the trigger
    interval (such as ``"5 minutes"``); without it the query processes all available data and stops. ``partitions`` is
    the number of state partitions, by default ``spark.sql.shuffle.partitions``; it is fixed for the lifetime of the
    checkpoint on first start. Output tables are compacted so that none consists of more than ``most_loads`` loads.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None
    most_loads: int = 24

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a unique batch key.

        The handler must be idempotent: after a failure, the last batch is replayed with the same key.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}/{batch_id}")

        return self._start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def append_to(self, stream_df: DataFrame, output_dir: str) -> StreamingQuery:
        """Append rows to a Parquet directory with exactly-once semantics."""
        return self._start(
            stream_df.sparkSession,
            stream_df.writeStream.format("parquet").option("path", output_dir),
        )

    def keep_current(
        self, aggregates_df: DataFrame, database: Database, table: Table
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation into a mutable table.

        Each micro-batch commits only its updated rows and never reads the table. A replay writes the same rows.
        """
        database.ensure(table)

        def upsert_batch(updates_df: DataFrame, _batch_key: str) -> None:
            self.tidy(
                database.apply(
                    f"{table.name} stream", lambda load: load.append(table, updates_df)
                ),
                table,
            )

        return self.for_each_batch(aggregates_df, upsert_batch, "update")

    def tidy(self, snapshot: Snapshot, *tables: Table) -> None:
        """Between micro-batches, compact all but the first load of each table with more than ``most_loads`` loads."""
        tables_to_compact = [
            table
            for table in tables
            if len(snapshot.loads.get(table.name, ())) > self.most_loads
        ]
        if tables_to_compact:
            snapshot.database.compact(*tables_to_compact, spare=1)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = (
            {} if spark.conf.get(_PROVIDER, None) else dict(_ROCKSDB_STATE_SETTINGS)
        )
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config on start, so the overrides only need to apply during that call.
        with _query_start_lock, session_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()
