"""Base class for streaming jobs, providing checkpointing, result tables and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tastesync.scratch import materialize, temporary_tables
from tastesync.session import overridden
from tastesync.sources.inputs import Inputs
from tastesync.sources.tables import FolderTable

Streams = Mapping[str, DataFrame]

_SPARK_CONF = {
    # State is retained for every key ever seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def parse_batch_number(label: str) -> int:
    """Return the 1-based micro-batch number encoded in a write label."""
    return int(label.rpartition("-")[2]) + 1


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    ``inputs`` provides the static tables, which are re-read for each micro-batch.

    After a failure, Spark replays the last micro-batch. Its writes reuse the original label, so
    those already committed are skipped and no rows are lost or duplicated.
    """

    streamed: Sequence[str]

    def __init__(self, inputs: Inputs, folder: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = folder

    @abstractmethod
    def changes(self, streams: Streams) -> DataFrame:
        """Build the streaming plan over the ``streamed`` inputs. It runs in update mode."""

    @abstractmethod
    def apply(self, changes: DataFrame, label: str) -> None:
        """Write one micro-batch of ``changes`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(
        self,
        streams: Streams,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Run a micro-batch every ``trigger_interval``, or if unset, process available data and stop.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot be
        changed after the first start.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        overrides = dict(_SPARK_CONF)
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        with overridden(self.spark, overrides):
            return writer.start()

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> FolderTable:
        return FolderTable(self.spark, f"{self.folder}/{name}", schema, key)

    def working_table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> FolderTable:
        """Return a table that is compacted more often because every micro-batch also reads it."""
        return FolderTable(
            self.spark, f"{self.folder}/{name}", schema, key, max_folders=8
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_tables():
            # Materialize the batch so that state is updated only once. Read it back through the
            # job's own session, because a stateful stream's session does not split skewed joins.
            changes = materialize(batch_df, self.spark)
            if not changes.isEmpty():
                self.apply(changes, f"{query_id}-{batch_id}")
