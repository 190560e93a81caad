"""Streaming jobs based on event time (recorded on the device) rather than ingestion time.

Rows with no ``created_at``, or received more than ``MAX_DELAY`` after it, are quarantined. This
rule depends only on the row itself, so results do not depend on file arrival time or order.
"""

from abc import abstractmethod
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.files import Folder
from tastesync.operators.counts import union_all
from tastesync.operators.joins import anti_join
from tastesync.plans.interactions import CLICK, SAVE, with_ids
from tastesync.sources import schemas
from tastesync.sources.schemas import TEXT, TIME, build_struct
from tastesync.sources.tables import FolderTable, WriteSeries, empty_table
from tastesync.streaming.job import StreamJob, Streams

MAX_DELAY = timedelta(hours=24)

EVENT_SCHEMA = build_struct(
    interaction_type=TEXT, user_id=TEXT, item_id=TEXT, created_at=TIME
)
_HISTORY_SCHEMA = build_struct(EVENT_SCHEMA, label=TEXT)


def is_on_time() -> Column:
    delay = F.col("received_at") - F.col("created_at")
    return F.coalesce(delay <= F.lit(MAX_DELAY), F.lit(False))


def event_counts() -> list[Column]:
    """Return the aggregate expressions for ``n_clicks`` and ``n_saves``."""
    event_type = F.col("interaction_type")
    return [
        F.count_if(event_type == CLICK).alias("n_clicks"),
        F.count_if(event_type == SAVE).alias("n_saves"),
    ]


class EventTimeJob(StreamJob):
    """A job over deduplicated clicks and saves, whose results can be updated by late events.

    It uses no watermark or state store, because a watermark would drop rows from a stalled log.
    All events are kept in a history table partitioned by day. Each micro-batch reads only the
    affected days, to deduplicate its events and let ``revise`` recompute the affected results.
    """

    streamed = (CLICK, SAVE)

    @abstractmethod
    def revise(self, events: DataFrame, label: str) -> None:
        """Update the results for new ``events``, which have already been added to the history."""

    def changes(self, streams: Streams) -> DataFrame:
        return union_all(
            streams[name].withColumn("interaction_type", F.lit(name))
            for name in self.streamed
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        self.set_aside().append(changes.filter(~is_on_time()), label)
        valid_events = (
            with_ids(changes).filter(is_on_time()).select(*EVENT_SCHEMA.names)
        )
        new_events = anti_join(
            valid_events.distinct(),
            self.history_around(valid_events),
            EVENT_SCHEMA.names,
        )
        # Stage under the label so that a replayed batch does not drop its own events as duplicates.
        staged = WriteSeries(self.spark, f"{self.folder}/new_events").add(
            new_events, "batch", label
        )
        events = self.spark.read.schema(EVENT_SCHEMA).parquet(staged.path)
        by_day = events.withColumn("day", to_epoch_day(F.col("created_at"))).hint(
            "rebalance", "day"
        )
        by_day = by_day.withColumn("label", F.lit(label))
        by_day.write.partitionBy("day").parquet(f"{self.folder}/history", mode="append")
        self.revise(events, label)

    def set_aside(self) -> FolderTable:
        return self.table(
            "set_aside", build_struct(schemas.INTERACTIONS, interaction_type=TEXT)
        )

    def history_around(self, events: DataFrame, margin: int = 0) -> DataFrame:
        """Read the history within ``margin`` days of the events. May contain duplicates."""
        return self._history_on(
            collect_nearby_days(events, F.col("created_at"), margin)
        ).drop("label")

    def history_before(self, label: str, days: Collection[int]) -> DataFrame:
        """Read the history for ``days``, excluding micro-batch ``label``. May contain duplicates."""
        return (
            self._history_on(days)
            .filter(~F.col("label").eqNullSafe(label))
            .drop("label")
        )

    def _history_on(self, days: Collection[int]) -> DataFrame:
        partition_names = {f"day={day}" for day in days}
        folder = Folder(self.spark, f"{self.folder}/history")
        paths = [
            f"{folder.path}/{name}"
            for name in folder.names()
            if name in partition_names
        ]
        if not paths:
            return empty_table(self.spark, _HISTORY_SCHEMA)
        return self.spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)


def collect_nearby_days(df: DataFrame, time_col: Column, margin: int) -> set[int]:
    """Collect the epoch days within ``margin`` days of any row's ``time_col``."""
    return expand_days(df.agg(F.collect_set(to_epoch_day(time_col))).first()[0], margin)


def expand_days(days: Collection[int], margin: int) -> set[int]:
    return {day + offset for day in days for offset in range(-margin, margin + 1)}


def to_epoch_day(time_col: Column) -> Column:
    return F.unix_date(time_col.cast("date"))


def explode_day_range(time_col: Column, days_before: int, days_after: int) -> Column:
    """Generate one row per epoch ``day`` in the given inclusive range around ``time_col``."""
    return F.explode(
        F.sequence(
            to_epoch_day(time_col) - days_before, to_epoch_day(time_col) + days_after
        )
    ).alias("day")
