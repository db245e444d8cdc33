"""Write streams to a table folder with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.schemas import Table
from gatecast.sources.scratch import materialize, scratch_scope

# The streams have no watermarks, so use RocksDB to let their state grow beyond the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


class StreamSink:
    """A sink that stores output and checkpoints in a table folder, so that streams can resume.

    With a trigger ``interval`` such as ``"1 minute"``, a stream runs until it is stopped. Without
    one, it processes all available files and then terminates.
    """

    def __init__(self, folder: TableFolder, interval: str | None = None):
        self.folder = folder
        self.interval = interval

    def commit_batches(
        self,
        stream_df: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, Commit], None],
        output_mode: str = "append",
    ) -> None:
        """Write each micro-batch as one commit, recording its ID to make retries idempotent."""
        batch_id_key = f"{name}_batch"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.folder.refresh()
            if batch_id <= self.folder.notes.get(batch_id_key, -1):
                # This batch was committed to the tables, but Spark stopped before checkpointing
                # it. It must still be evaluated for the state store to advance.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.folder.spark), self.folder.commit() as commit:
                commit.notes[batch_id_key] = batch_id
                write_batch(batch_df, commit)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder.root}/_streams/{name}")
            .trigger(**trigger)
        )
        with _stream_start_lock, _apply_default_conf(
            self.folder.spark, ROCKSDB_STATE_STORE_CONF
        ):
            query = writer.start()
        query.awaitTermination()

    def commit_changes(
        self,
        stateful_df: DataFrame,
        name: str,
        write_updates: Callable[[DataFrame, Commit], None],
    ) -> None:
        """Like ``commit_batches``, for the new and updated rows of a stateful stream.

        A stateful batch must be evaluated exactly once, and its session cannot optimize skewed
        joins. It is therefore materialized and read back in the folder's own session.
        """

        def write_batch(batch_df: DataFrame, commit: Commit) -> None:
            write_updates(materialize(batch_df, self.folder.spark), commit)

        self.commit_batches(stateful_df, name, write_batch, output_mode="update")

    def upsert(self, agg_df: DataFrame, table: Table) -> None:
        """Keep a table in sync with a streaming aggregation by upserting the changed rows."""
        self.commit_changes(
            agg_df, table.name, lambda df, commit: commit.upsert(table, df)
        )


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings the user has not set. A stream retains its startup config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
