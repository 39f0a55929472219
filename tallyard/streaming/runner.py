"""Lifecycle management for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.plans.reuse import cached
from tallyard.session import is_local, using_defaults
from tallyard.sources.tables import Batch, StoredTable, empty_dataframe
from tallyard.sources.warehouse import Warehouse

# Use RocksDB for state too large for the heap, and checkpoint changelogs instead of per-batch snapshots.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveView:
    """A streaming job's output table, with an optional ``present`` transform applied on read."""

    table: StoredTable
    present: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the current result."""
        df = self.table.read()
        return self.present(df) if self.present else df


@dataclass
class StreamRunner:
    """Runs streaming queries whose tables and checkpoints are stored in ``warehouse``.

    Without an ``interval``, starting a query processes all available data and then returns, which
    suits scheduled jobs. With one, such as ``"1 minute"``, queries run until :meth:`stop`.
    """

    warehouse: Warehouse
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list)

    def each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, Batch], None]
    ) -> None:
        """Call ``handler`` with the new or updated rows of each non-empty micro-batch.

        After a restart, the last batch may be replayed with the same ``Batch``, so ``handler``
        must pass it to every write that is not already idempotent.
        """
        spark = self.warehouse.spark

        def process_batch(updates: DataFrame, batch_id: int) -> None:
            # Adaptive query execution is disabled in a stateful query's session. The union rebinds
            # the rows to the caller's session, where skewed joins and writes are split.
            with cached(
                empty_dataframe(spark, updates.schema).union(updates)
            ) as batch_df:
                # count() runs the stateful step exactly once, whether the handler then reads the
                # rows several times or, for an already committed batch, not at all.
                if batch_df.count():
                    handler(batch_df, Batch(name, batch_id))

        self._start(
            name, stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def catch_up(self) -> None:
        """Block until the running queries have processed and committed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate, raising if any of them fails."""
        running = self.queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]

    def stop(self) -> None:
        """Stop all queries. Restarting them on the same warehouse resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.warehouse.folder}/checkpoints/{name}"
        spark = self.warehouse.spark
        defaults = dict(_STATE_STORE_CONFIG)
        if is_local(spark):
            # State partitions are never coalesced, and the default of 200 is excessive in local mode.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A streaming query copies the session config when it starts.
        with using_defaults(spark, defaults):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        self.queries.append(query)
        if not self.interval:
            query.awaitTermination()
