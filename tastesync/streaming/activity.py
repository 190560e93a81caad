"""Streaming aggregations of shop activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tastesync.functions.keys import all_non_empty
from tastesync.functions.time import from_instant, to_instant
from tastesync.operators.joins import distinct_keys, lookup
from tastesync.operators.ranking import top_n_per_key
from tastesync.plans.interactions import CLICK, item_categories
from tastesync.scratch import materialize
from tastesync.sources.schemas import COUNT, USER_ITEM_KEY, TEXT, TIME, build_struct
from tastesync.sources.tables import FolderTable
from tastesync.streaming.event_time import EventTimeJob, event_counts


class CategoryActivity(EventTimeJob):
    """Counts clicks, saves and distinct users per clock hour and category."""

    _KEY = ("hour_start", "category_type")

    def revise(self, events: DataFrame, label: str) -> None:
        hours = events.select(_hour_start()).distinct()
        history = self.history_around(events).select("*", _hour_start())
        catalog = self.inputs.read("item_catalog", "id", "category_type")
        categories = item_categories(catalog.filter(all_non_empty("category_type")))
        affected_events = lookup(history, hours, ["hour_start"], "left_semi").distinct()
        counts = (
            lookup(affected_events, categories, ["item_id"], "left")
            .fillna({"category_type": "unknown"})
            .groupBy(*self._KEY)
            .agg(*event_counts(), F.count_distinct("user_id").alias("n_users"))
        )
        self._activity().upsert(counts, label)

    def result(self) -> DataFrame:
        return self._activity().read()

    def _activity(self) -> FolderTable:
        schema = build_struct(
            hour_start=TIME,
            category_type=TEXT,
            n_clicks=COUNT,
            n_saves=COUNT,
            n_users=COUNT,
        )
        return self.table("activity", schema, self._KEY)


class TrendingItems(EventTimeJob):
    """Ranks the top 10 items by distinct clicking users, in 24-hour windows sliding by 6 hours."""

    streamed = (CLICK,)
    _PLACES = 10

    def revise(self, events: DataFrame, label: str) -> None:
        key = ["window_start", "item_id"]
        history = _in_sliding_days(self.history_around(events, margin=1))
        affected_events = lookup(
            history, distinct_keys(_in_sliding_days(events), key), key, "left_semi"
        )
        n_users = F.count_distinct("user_id").alias("n_users")
        updated_counts = materialize(affected_events.groupBy(*key).agg(n_users))

        # Counts never decrease, so a window's new top N comes from its old top N and updated items.
        windows = distinct_keys(updated_counts, ["window_start"])
        previous_top_n = (
            self.result().join(windows, "window_start", "left_semi").drop("trend_rank")
        )
        candidates = previous_top_n.unionByName(updated_counts).groupBy(
            "window_start", "item_id"
        )
        ranked = top_n_per_key(
            candidates.agg(F.max("n_users").alias("n_users")),
            ["window_start"],
            [F.desc("n_users"), "item_id"],
            self._PLACES,
            "trend_rank",
        )
        self._trends().upsert(ranked, label)

    def result(self) -> DataFrame:
        return self._trends().read()

    def _trends(self) -> FolderTable:
        schema = build_struct(
            window_start=TIME, trend_rank=IntegerType(), item_id=TEXT, n_users=COUNT
        )
        return self.working_table("trends", schema, ["window_start", "trend_rank"])


def _in_sliding_days(events: DataFrame) -> DataFrame:
    window = F.window(to_instant("created_at"), "24 hours", "6 hours").alias("day")
    return events.select(window, *USER_ITEM_KEY).select(
        from_instant("day.start").alias("window_start"), *USER_ITEM_KEY
    )


def _hour_start() -> Column:
    midnight = F.col("created_at").cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour("created_at"), midnight).alias("hour_start")
