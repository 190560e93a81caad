"""Writing one batch to three sinks that share no transaction.

The ledger and the serving table each hide a row from later runs, so a run that died between two
writes could never be made good by planning it again. The batch is therefore staged first, a
marker is set beside it after each write, and an unfinished batch is completed before any other.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.files import Folder
from tastesync.functions.metadata import conform_metadata
from tastesync.functions.time import timestamp_ntz_lit, utc_now
from tastesync.operators.joins import anti_join
from tastesync.operators.metrics import ObservedMetrics
from tastesync.plans.batches import (
    ledger_records,
    record_counts,
    serving_records,
    vector_records,
)
from tastesync.scratch import materialize
from tastesync.sources import schemas
from tastesync.sources.calls import RetryPolicy
from tastesync.sources.row_store import ConnectRows, load_rows
from tastesync.sources.tables import BatchRejectedError, Write, empty_table
from tastesync.sources.vector_store import (
    WriterFactory,
    refused_vectors,
    upload_vectors,
)
from tastesync.sync.sinks import Sinks, reject

logger = logging.getLogger(__name__)


class PublishingStopped(Exception):
    """The run stopped where it was asked to. The next run finishes its batch."""


class SinkWriteEvent(NamedTuple):
    """The news that ``n_rows`` rows of the batch with this ``label`` have reached a sink."""

    label: str
    sink: str
    n_rows: int


class Publisher:
    """Publishes batches to the vector table, then the ledger, then the serving table.

    A failed write stops the run before the next. ``run_time`` is the time that the ledger
    records, by default the time of staging. ``stop_after`` names a sink after which to stop, for
    example to look at new vectors before the shop serves them.

    With a ``store``, the vectors are first uploaded to it. A vector that it refuses is rejected and
    left out of the batch, and so stays pending. If the serving table refuses the batch, the
    executors offer its rows through ``serving_client``, and those at fault are rejected. Without
    that client the run stops, and a run that has one can finish the batch. Outages of either
    store are waited out as ``retries`` says, and never count against a row.

    ``on_written`` is told of each write as soon as it is done, with a count that was taken from
    the write itself. ``delivered`` lists the labels of the batches that were completed.
    """

    def __init__(
        self,
        sinks: Sinks,
        run_time: datetime | None = None,
        stop_after: str | None = None,
        store: WriterFactory | None = None,
        serving_client: ConnectRows | None = None,
        retries: RetryPolicy = RetryPolicy(),
        on_written: Callable[[SinkWriteEvent], None] = logger.info,
    ):
        self.sinks = sinks
        self.delivered: list[str] = []
        self._run_time = run_time
        self._stop_after = stop_after
        self._store = store
        self._serving_client = serving_client
        self._retries = retries
        self._on_written = on_written

    def finish_pending(self) -> DataFrame:
        """Complete and return the batch that an earlier run left, if any; else return no rows.

        Call this before reading the sinks.
        """
        latest = next(self.sinks.batches.newest_first(), None)
        if latest and not self._marker(latest, "serving").exists():
            return self._deliver(latest)
        return empty_table(self.sinks.spark, schemas.BATCH)

    def publish(self, batch: DataFrame, label: str | None = None) -> DataFrame:
        """Publish a batch and return what got through. A ``label`` is published only once."""
        if earlier := self._staged(label):
            return self._deliver(earlier)
        run_time = timestamp_ntz_lit(self._run_time or utc_now())
        metadata = conform_metadata(batch, schemas.SINK_METADATA)
        batch = batch.withColumns({"created_at": run_time, "metadata": metadata}).to(
            schemas.BATCH
        )
        if self._store:
            batch = self._accepted_by_store(materialize(batch))
        counts = ObservedMetrics(batch, **record_counts())
        return self._deliver(
            self.sinks.batches.add(counts.rows, "batch", label), counts
        )

    def staged_batch(self, label: str) -> DataFrame:
        """The batch that was published under ``label``; no rows if there was none."""
        staged = self._staged(label)
        return (
            self._read(staged)
            if staged
            else empty_table(self.sinks.spark, schemas.BATCH)
        )

    def _staged(self, label: str | None) -> Write | None:
        candidates = self.sinks.batches.newest_first() if label else ()
        return next((write for write in candidates if write.label == label), None)

    def _read(self, staged: Write) -> DataFrame:
        return self.sinks.spark.read.schema(schemas.BATCH).parquet(staged.path)

    def _accepted_by_store(self, batch: DataFrame) -> DataFrame:
        calls = upload_vectors(
            vector_records(batch),
            self._store,
            isolate_refusals=True,
            retries=self._retries,
        )
        refused = materialize(refused_vectors(calls))
        reject(self.sinks.rejects, "vector_store", refused)
        return anti_join(batch, refused, schemas.USER_POINT_KEY)

    def _deliver(
        self, staged: Write, counts: ObservedMetrics | None = None
    ) -> DataFrame:
        batch = self._read(staged)
        for name, shape, write in (
            ("user_vectors", vector_records, self.sinks.user_vectors.upsert),
            ("ledger", ledger_records, self.sinks.ledger.append),
            ("serving", serving_records, self.sinks.serving.upsert),
        ):
            done = self._marker(staged, name)
            if done.exists():
                continue
            records, n_rows = shape(batch), 0
            try:
                if counts[name] if counts else not records.isEmpty():
                    written = ObservedMetrics(records, n_rows=F.count("*"))
                    write(written.rows, staged.label)
                    n_rows = written["n_rows"]
            except BatchRejectedError as refusal:
                if name != "serving" or not self._serving_client:
                    raise
                logger.warning(
                    "batch %d refused, serving it in parts: %s", staged.number, refusal
                )
                batch = anti_join(
                    batch, self._serve_in_parts(records), schemas.USER_ITEM_KEY
                )
                n_rows = shape(batch).count()
            done.touch()
            self._on_written(SinkWriteEvent(staged.label, name, n_rows))
            if name == self._stop_after:
                raise PublishingStopped(f"batch {staged.number} stopped after {name}")
        self.delivered.append(staged.label)
        return batch

    def _serve_in_parts(self, records: DataFrame) -> DataFrame:
        """Returns the rows at fault. Only upserts are used, so a repeated run ends the same."""
        outcomes = load_rows(
            records,
            schemas.USER_ITEM_KEY,
            self._serving_client,
            replace_singly=True,
            retries=self._retries,
        )
        refused = outcomes.filter(F.col("reason").isNotNull()).drop("outcome")
        reject(self.sinks.rejects, "serving", refused)
        return refused

    def _marker(self, staged: Write, sink: str) -> Folder:
        return Folder(self.sinks.spark, f"{staged.path}/_done_{sink}")
