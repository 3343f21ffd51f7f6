"""Streaming sinks that write each micro-batch to a versioned table exactly once.

Rows are committed together with their batch ID, so a batch replayed after a restart is skipped.
The streaming checkpoint is stored in the table directory to keep its batch IDs in sync with the
table's.

Without a trigger ``interval``, such as ``"1 minute"``, a query processes the available files and
stops. On restart, it resumes from the checkpoint.

Small files are compacted as needed after each batch, so a table's file count grows with data
volume rather than with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macadam.functions import ColumnOrName
from macadam.operators.aggregates import latest_per_key, sum_by
from macadam.plans.merge import get_affected_partitions, upsert
from macadam.runtime import cached, settings
from macadam.sources.versioned import VersionedTable

Transform = Callable[[DataFrame], DataFrame]

# Grace period for readers of files that a running stream wrote and has since superseded.
RETENTION_SECONDS = 24 * 3600

# State is never evicted, so it must be stored on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Stateful queries disable adaptive query execution (AQE), and their micro-batches inherit that.
# Writing a batch is a regular batch job, which needs AQE to plan joins and size output files.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A versioned table and the streaming query that writes to it."""

    query: StreamingQuery
    table: VersionedTable
    columns: tuple[ColumnOrName, ...] = ("*",)

    def showing(self, *columns: ColumnOrName) -> StreamingTable:
        """Return a copy whose ``read`` selects the given columns or expressions."""
        return replace(self, columns=columns)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read().select(*self.columns)

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def append_rows(
    stream: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingTable:
    """Append each micro-batch to the table."""
    return _start(stream, table, table.append, interval)


def accumulate_totals(
    stream: DataFrame,
    table: VersionedTable,
    group_cols: Sequence[str],
    aggregate: Transform,
    interval: str | None = None,
    regroup: Transform = lambda df: df,
) -> StreamingTable:
    """Apply ``aggregate`` then ``regroup`` to each batch and add the result to per-group totals.

    All table columns except ``group_cols`` are summed. The table itself holds the running state,
    and each batch rewrites the affected partitions. The aggregate is fully computed and cached, as
    Spark must consume the whole batch to commit streaming state; ``regroup`` can safely reuse it.
    """
    measures = [name for name in table.schema.fieldNames() if name not in group_cols]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate(batch_df)) as aggregated_df:
            aggregated_df.count()
            increment_df = regroup(aggregated_df)
            partitions = get_affected_partitions(increment_df, table)
            totals_df = sum_by(
                table.read(partitions).unionByName(increment_df), group_cols, *measures
            )
            table.replace(totals_df, partitions, batch_id)

    return _start(stream, table, write_batch, interval)


def upsert_latest(
    stream: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    version: Sequence[str],
    interval: str | None = None,
) -> StreamingTable:
    """Upsert the row with the highest ``version`` for each key, regardless of arrival order.

    Each micro-batch rewrites only the files that contain updated rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(table, latest_per_key(batch_df, keys, version), keys, version, batch_id)

    return _start(stream, table, write_batch, interval)


def _start(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingTable:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.current().batch_id:
            with settings(batch_df.sparkSession, _BATCH_SETTINGS):
                write_batch(batch_df, batch_id)
            table.compact()
            table.remove_superseded(RETENTION_SECONDS)
        else:
            # The batch is already committed, but Spark saves its state only if the rows are read.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    unset_defaults = {
        k: v for k, v in _STATE_DEFAULTS.items() if spark.conf.get(k, None) is None
    }
    with settings(spark, unset_defaults):
        return StreamingTable(
            writer.start(checkpointLocation=table.stream_checkpoint), table
        )
