"""Per-user streaming jobs: sessionization and last-click attribution of saves."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tastesync.functions.time import EPOCH, timestamp_ntz_lit, seconds_between
from tastesync.operators.counts import union_all
from tastesync.operators.crowding import CrowdedKeys
from tastesync.operators.joins import distinct_keys, lookup, anti_join
from tastesync.operators.ordered import previous_values
from tastesync.plans.interactions import CLICK, SAVE
from tastesync.scratch import materialize
from tastesync.sources.schemas import COUNT, USER_ITEM_KEY, TEXT, TIME, build_struct
from tastesync.sources.tables import FolderTable
from tastesync.streaming.event_time import (
    EVENT_SCHEMA,
    EventTimeJob,
    to_epoch_day,
    explode_day_range,
    collect_nearby_days,
    event_counts,
    expand_days,
)

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(hours=24)

# Maximum number of events per user to sort in a single task.
MOST_EVENTS_IN_ORDER = 100_000


def session_starts(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return the session start (``started_at``) for each user and time ``slot`` with events.

    Slots are as long as the gap, so a user's events in one slot always share a session. Events are
    pre-aggregated by slot, which limits the sort to one row per slot however active the user is.
    """
    slot_bounds = events.groupBy("user_id", _time_slot(gap)).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    within_gap = F.col("first") - F.lag("last").over(user_window) <= F.lit(gap)
    return slot_bounds.withColumn(
        "opens_at", F.when(within_gap, None).otherwise(F.col("first"))
    ).select("user_id", "slot", F.max("opens_at").over(user_window).alias("started_at"))


def sessionize(events: DataFrame, gap: timedelta, *extra_aggs: Column) -> DataFrame:
    """Group each user's events into sessions, splitting on inactivity longer than ``gap``.

    ``extra_aggs`` are additional per-session aggregates. Events of non-skewed users are shuffled
    once; those of skewed users stay distributed and are assigned to sessions by time slot.
    """
    non_skewed, skewed = CrowdedKeys(["user_id"], MOST_EVENTS_IN_ORDER, events).split(
        events
    )
    event_time = F.col("created_at")
    user_window = Window.partitionBy("user_id").orderBy("created_at")
    within_gap = event_time - F.lag(event_time).over(user_window) <= F.lit(gap)
    non_skewed = non_skewed.withColumn(
        "opens_at", F.when(within_gap, None).otherwise(event_time)
    )
    return union_all(
        session_events.groupBy("user_id", "started_at").agg(
            F.max("created_at").alias("ended_at"),
            *event_counts(),
            F.count_distinct("item_id").alias("n_items"),
            *extra_aggs,
        )
        for session_events in (
            non_skewed.withColumn("started_at", F.max("opens_at").over(user_window)),
            lookup(
                skewed.select("*", _time_slot(gap)),
                session_starts(skewed, gap),
                ["user_id", "slot"],
            ),
        )
    )


class UserSessions(EventTimeJob):
    """Maintains every user's browsing sessions, including open ones.

    A late event can move a session's start or merge it into an earlier one. Its old row is then
    marked ``superseded``. A micro-batch recomputes the affected sessions from the events on the
    days they span, without reading the sessions table.
    """

    _KEY = ("user_id", "started_at")

    def revise(self, events: DataFrame, label: str) -> None:
        days = collect_nearby_days(events, F.col("created_at"), 1)
        margin_days = 1
        is_new = F.col("is_new")
        flag_aggs = F.bool_or(is_new).alias("has_new"), F.bool_or(~is_new).alias(
            "has_old"
        )
        while True:
            prior_events = self._earlier_events(events, label, days)
            all_events = events.withColumn("is_new", F.lit(True))
            all_events = all_events.unionByName(
                prior_events.withColumn("is_new", F.lit(False))
            )
            sessions = materialize(sessionize(all_events, SESSION_GAP, *flag_aggs))
            updated = sessions.filter("has_new")
            # A session within the inactivity gap of an unread day may extend into that day.
            padded_bounds = (
                F.col("started_at") - SESSION_GAP,
                F.col("ended_at") + SESSION_GAP,
            )
            boundaries = updated.select(
                F.explode(F.array(*padded_bounds)).alias("edge")
            )
            unread_days = collect_nearby_days(boundaries, F.col("edge"), 0) - days
            if not unread_days:
                break
            margin_days *= 4
            days |= expand_days(unread_days, margin_days)

        prior_keys = distinct_keys(session_starts(prior_events, SESSION_GAP), self._KEY)
        superseded_keys = anti_join(prior_keys, sessions.filter("has_old"), self._KEY)
        upserts = updated.withColumn("superseded", F.lit(False)).unionByName(
            superseded_keys.withColumn("superseded", F.lit(True)),
            allowMissingColumns=True,
        )
        self._sessions().upsert(upserts, label)

    def result(self) -> DataFrame:
        return self._sessions().read().filter(~F.col("superseded")).drop("superseded")

    def _earlier_events(
        self, events: DataFrame, label: str, days: set[int]
    ) -> DataFrame:
        """Return these users' distinct events on the given ``days`` from earlier micro-batches."""
        users = distinct_keys(events, ["user_id"])
        user_history = lookup(
            self.history_before(label, days), users, ["user_id"], "left_semi"
        )
        return materialize(user_history.select(*EVENT_SCHEMA.names).distinct())

    def _sessions(self) -> FolderTable:
        count_fields = dict.fromkeys(("n_clicks", "n_saves", "n_items"), COUNT)
        schema = build_struct(
            user_id=TEXT,
            started_at=TIME,
            ended_at=TIME,
            **count_fields,
            superseded=BooleanType(),
        )
        return self.table("sessions", schema, self._KEY)


class SaveAttribution(EventTimeJob):
    """Attributes each save to the user's latest click on that item in the preceding 24 hours."""

    _KEY = (*USER_ITEM_KEY, "saved_at")

    def revise(self, events: DataFrame, label: str) -> None:
        event_time = F.col("created_at")
        event_type = F.col("interaction_type")
        lookback = F.lit(ATTRIBUTION_WINDOW)
        history = self.history_around(events, margin=1).withColumn(
            "day", to_epoch_day(event_time)
        )
        # An event can affect saves on the same day and the next, and each save looks back one day.
        affected_days = events.select(
            *USER_ITEM_KEY, explode_day_range(event_time, 0, 1)
        )
        save_days = distinct_keys(
            history.filter(event_type == SAVE), affected_days.columns
        )
        recompute_keys = materialize(
            save_days.join(affected_days.distinct(), affected_days.columns)
        )
        timeline = lookup(
            history, distinct_keys(recompute_keys, USER_ITEM_KEY), USER_ITEM_KEY
        )
        click_time = F.when(event_type == CLICK, event_time)
        # Clicks sort before saves, so a click with the same timestamp as the save counts.
        with_click = previous_values(
            timeline.distinct(),
            USER_ITEM_KEY,
            [event_time, event_type],
            click=click_time,
        )
        clicked_at = F.when(
            event_time - F.col("click") <= lookback, F.col("click")
        ).alias("clicked_at")
        saves = lookup(
            with_click.filter(event_type == SAVE),
            recompute_keys,
            recompute_keys.columns,
        )
        self._saves().upsert(
            saves.select(*USER_ITEM_KEY, event_time.alias("saved_at"), clicked_at),
            label,
        )

    def result(self) -> DataFrame:
        return self._saves().read()

    def _saves(self) -> FolderTable:
        schema = build_struct(
            user_id=TEXT, item_id=TEXT, saved_at=TIME, clicked_at=TIME
        )
        return self.table("saves", schema, self._KEY)


def _time_slot(gap: timedelta) -> Column:
    epoch_seconds = seconds_between(timestamp_ntz_lit(EPOCH), "created_at")
    return F.floor(epoch_seconds / int(gap.total_seconds())).alias("slot")
