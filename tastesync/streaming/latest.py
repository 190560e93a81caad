"""Streaming jobs that maintain one current row per key. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from tastesync.functions.keys import all_non_empty
from tastesync.functions.vectors import infer_dimension, divide_vector, vector_sum
from tastesync.operators.joins import lookup
from tastesync.plans.datasets import point_embeddings
from tastesync.plans.interactions import (
    CLICK,
    SAVE,
    union_interaction_logs,
    filter_has_point,
)
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import (
    COUNT,
    USER_ITEM_KEY,
    TEXT,
    TIME,
    USER_POINT_KEY,
    build_struct,
)
from tastesync.sources.shards import ShardedTable
from tastesync.sources.tables import FolderTable
from tastesync.streaming.distinct import first_sightings, without_repeats
from tastesync.streaming.job import StreamJob, Streams, parse_batch_number


class DistinctInteractions(StreamJob):
    """Maintains deduplicated clicks and saves, which a sync can read instead of the raw logs."""

    streamed = (CLICK, SAVE)
    _KEY = ("interaction_type", *USER_ITEM_KEY, "point_id")

    def changes(self, streams: Streams) -> DataFrame:
        interactions = filter_has_point(
            union_interaction_logs(streams[CLICK], streams[SAVE])
        )
        return interactions.groupBy(*self._KEY).agg(
            F.count("*").alias("n_rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        self._interactions().upsert(changes, label)

    def result(self) -> DataFrame:
        return self._interactions().read()

    def _interactions(self) -> FolderTable:
        key_fields = dict.fromkeys(self._KEY, TEXT)
        schema = build_struct(
            **key_fields, n_rows=COUNT, first_received_at=TIME, last_received_at=TIME
        )
        return self.table("interactions", schema, self._KEY)


class LatestQueries(StreamJob):
    """Maintains the latest search and the search count per user, photo and text."""

    streamed = ("search_queries",)
    _KEY = ("user_id", "image_url", "text")

    def changes(self, streams: Streams) -> DataFrame:
        searches = streams["search_queries"].filter(all_non_empty("user_id"))
        # Nulls sort first in a struct, so a search without a timestamp ranks below any with one.
        latest = F.max(F.struct("created_at", F.col("id").alias("query_id")))
        return (
            without_repeats(searches, ["user_id", "id"])
            .groupBy(*self._KEY)
            .agg(latest.alias("latest"), F.count("*").alias("n_asked"))
            .select(*self._KEY, "latest.*", "n_asked")
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        self._searches().upsert(changes, label)

    def result(self) -> DataFrame:
        return self._searches().read()

    def _searches(self) -> FolderTable:
        key_fields = dict.fromkeys(self._KEY, TEXT)
        schema = build_struct(
            **key_fields, query_id=TEXT, created_at=TIME, n_asked=COUNT
        )
        return self.table("searches", schema, self._KEY)


class UserTastes(StreamJob):
    """Maintains the mean vector of each user's saved points incrementally, using a running sum."""

    streamed = (SAVE,)

    def changes(self, streams: Streams) -> DataFrame:
        saves = filter_has_point(streams[SAVE]).filter(all_non_empty("user_id"))
        return first_sightings(saves, USER_POINT_KEY)

    def apply(self, changes: DataFrame, label: str) -> None:
        vectors = self.inputs.read("item_vectors")
        increments = lookup(changes, point_embeddings(vectors), ["point_id"]).select(
            "user_id", F.lit(1).alias("n_points"), F.col("embedding").alias("total")
        )
        affected_users = changes.select("user_id").distinct()
        existing = (
            self._tastes()
            .read()
            .drop("taste")
            .join(affected_users, "user_id", "left_semi")
        )
        by_user = existing.unionByName(increments).groupBy("user_id")
        updated = by_user.agg(
            F.sum("n_points").alias("n_points"),
            vector_sum("total", infer_dimension(vectors)).alias("total"),
        )
        self._tastes().upsert(
            updated.withColumn("taste", divide_vector("total", "n_points")), label
        )

    def result(self) -> DataFrame:
        return self._tastes().read().drop("total")

    def _tastes(self) -> FolderTable:
        vector_type = ArrayType(DoubleType())
        schema = build_struct(
            user_id=TEXT, n_points=COUNT, taste=vector_type, total=vector_type
        )
        return self.working_table("tastes", schema, ["user_id"])


class VectorWaits(StreamJob):
    """Joins each user's first click on a point to the first arrival of that point's vector.

    A click can stay pending indefinitely, and popular points are hot keys. Pending clicks are
    therefore stored in a table, as a stream-stream join would hold a point's state in one task.
    Clicks and arrivals are sharded by point, so a micro-batch reads only the shards for its points.
    """

    streamed = (CLICK, "item_vectors")

    def __init__(self, inputs: Inputs, folder: str, n_shards: int = 256):
        super().__init__(inputs, folder)
        schema = build_struct(user_id=TEXT, point_id=TEXT, seen_at=TIME)
        self._clicks, self._arrivals = (
            ShardedTable(self.spark, f"{folder}/{name}", schema, {"point_id": n_shards})
            for name in ("clicks", "arrivals")
        )

    def changes(self, streams: Streams) -> DataFrame:
        """Return the earliest timestamp per user and point. Vector arrivals have a null user."""
        clicks = (
            streams[CLICK]
            .filter(all_non_empty(*USER_POINT_KEY))
            .select(*USER_POINT_KEY, "received_at")
        )
        vectors = streams["item_vectors"].select(
            F.lit(None), "id", "metadata.created_at"
        )
        return _get_earliest_arrivals(
            clicks.union(vectors).withColumnRenamed("received_at", "seen_at")
        )

    def apply(self, changes: DataFrame, label: str) -> None:
        is_click = F.col("user_id").isNotNull()
        new_clicks = self._clicks.add(
            changes.filter(is_click), parse_batch_number(label)
        )
        new_vectors = self._arrivals.add(
            changes.filter(~is_click), parse_batch_number(label)
        )

        clicks = _get_earliest_arrivals(
            self._clicks.at(new_vectors).unionByName(new_clicks)
        )
        arrivals = _get_earliest_arrivals(self._arrivals.at(changes))
        vectors = arrivals.select("point_id", F.col("seen_at").alias("indexed_at"))
        ready_at = F.greatest("seen_at", "indexed_at")
        matched = lookup(clicks, vectors, ["point_id"]).select(
            *USER_POINT_KEY,
            F.col("seen_at").alias("clicked_at"),
            ready_at.alias("ready_at"),
            (ready_at > F.col("seen_at")).alias("waited"),
        )
        self._matches().upsert(matched, label)

    def result(self) -> DataFrame:
        return self._matches().read()

    def _matches(self) -> FolderTable:
        schema = build_struct(
            user_id=TEXT,
            point_id=TEXT,
            clicked_at=TIME,
            ready_at=TIME,
            waited=BooleanType(),
        )
        return self.table("matches", schema, USER_POINT_KEY)


def _get_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the earliest ``seen_at`` per user and point.

    A null timestamp marks a pre-existing row. Wrapping it in a struct makes it the minimum.
    """
    earliest = F.min(F.struct("seen_at"))["seen_at"]
    return arrivals.groupBy(*USER_POINT_KEY).agg(earliest.alias("seen_at"))
