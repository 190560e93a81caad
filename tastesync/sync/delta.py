"""Incremental item sync that processes only each run's new rows.

A user-item pair that cannot be published yet is added to a waitlist, with the reason as its state.
It is re-evaluated only when a new interaction, catalog row or vector affects it. All state kept
between runs is sharded by the key that triggers re-evaluation, so a run reads only the shards that
its new rows reference and never rescans old log rows. From the ledger and the serving table it
reads only the shards of the affected users. The sinks end up the same as after full rescans.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.operators.joins import KeySet, flag_members, lookup
from tastesync.operators.metrics import ObservedMetrics
from tastesync.operators.ranking import first_per_key
from tastesync.plans import batches, interactions
from tastesync.plans.datasets import VECTOR_JOIN_KEY, by_address
from tastesync.scratch import materialize, temporary_tables
from tastesync.sources.schemas import (
    USER_ITEM_KEY,
    TEXT,
    USER_LISTING_KEY,
    build_struct,
)
from tastesync.sources.shards import ShardedTable, ShardedVectors
from tastesync.sync.publisher import Publisher
from tastesync.sync.sinks import USER_INDEX_COLUMNS, Sinks, find_rows_missing_ids

# States that remove a pair from the waitlist. The second means another job published it first.
TERMINAL_STATES = ("published", "published_elsewhere")

_SELECTED_INTERACTION_COLUMNS = ("interaction_type", "point_id")


class DeltaSync:
    """Incremental sync with state under ``folder``, in ``n_shards`` shards per table and category.

    A pending pair's state is the first of these that applies:

    - ``no_catalog``: the item is not in the catalog;
    - ``no_vector``: the point does not exist in the item's category;
    - ``no_listing``: the vector has no listing ID;
    - ``repeat``: the user already has the listing through another item;
    - ``refused``: the publisher's vector store rejected the vector.
    """

    def __init__(self, spark: SparkSession, folder: str, n_shards: int = 256):
        def make_table(name: str, *columns: str, **buckets: int) -> ShardedTable:
            schema = build_struct(**dict.fromkeys(columns, TEXT))
            return ShardedTable(spark, f"{folder}/{name}", schema, buckets)

        self._name = hashlib.sha256(folder.encode()).hexdigest()[:16]
        self._n_shards = n_shards
        self._vectors = ShardedVectors(spark, f"{folder}/vectors", n_shards)
        self._categories = make_table(
            "categories", "item_id", "category_type", item_id=n_shards
        )
        self._pairs = make_table(
            "pairs",
            *USER_ITEM_KEY,
            *_SELECTED_INTERACTION_COLUMNS,
            "previous_state",
            "state",
            item_id=n_shards,
        )
        self._awaited = make_table(
            "awaited",
            *VECTOR_JOIN_KEY,
            *USER_ITEM_KEY,
            category_type=1,
            point_id=n_shards,
        )

    def last_run(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        return self._pairs.last_delivery()

    def waiting(self) -> DataFrame:
        """Return the unpublished pairs, each with its selected interaction."""
        return _get_pending_pairs(self._pairs.read())

    def state_changes(self) -> DataFrame:
        """Return the change log: for each run, the pairs whose state is new or has changed."""
        return _get_state_transitions(self._pairs.read())

    def run(
        self,
        run_no: int,
        new_log: DataFrame,
        new_catalog: DataFrame,
        new_vectors: DataFrame,
        publisher: Publisher,
    ) -> DataFrame:
        """Ingest the rows added since the last run, publish eligible pairs and return state changes.

        Runs are numbered consecutively from 1. A failed run must be retried with the same rows.
        Repeating a completed run is a no-op.
        """
        if not 1 <= run_no <= self.last_run() + 1:
            raise ValueError(
                f"run {self.last_run() + 1} has to come before run {run_no}"
            )
        if run_no > self.last_run():
            with temporary_tables():
                publisher.finish_pending()
                publisher.sinks.reject_few(
                    "interactions",
                    find_rows_missing_ids(new_log, *USER_ITEM_KEY),
                    self._n_shards,
                )
                categories = self._categories.add(
                    interactions.item_categories(new_catalog), run_no
                )
                vectors = self._vectors.add(new_vectors, run_no)
                affected_pairs = self._touched(
                    new_log, categories, vectors, publisher.sinks
                )
                # Pairs published by a failed attempt are in the sinks, but still need to be logged.
                attempted_batch = publisher.staged_batch(self._label(run_no))
                is_unresolved = (
                    F.col("before").isNotNull() | F.col("attempted") | ~_is_recorded()
                )
                affected_pairs = flag_members(
                    affected_pairs, attempted_batch, USER_ITEM_KEY, "attempted"
                ).filter(is_unresolved)
                self._settle(materialize(affected_pairs), run_no, publisher)
        return _get_state_transitions(self._pairs.delivered(run_no))

    def _label(self, run_no: int) -> str:
        return f"delta-{self._name}-{run_no}"

    def _recorded(
        self, sinks: Sinks, sink_name: str, key: Sequence[str], users: DataFrame
    ) -> KeySet:
        """Return a sink's keys from its bucketed index if configured, else from these users' shards."""
        if sinks.key_buckets:
            return sinks.keys(sink_name, key)
        return sinks.near(
            sink_name, USER_INDEX_COLUMNS[sink_name], users, self._n_shards
        )

    def _touched(
        self, log: DataFrame, categories: DataFrame, vectors: DataFrame, sinks: Sinks
    ) -> DataFrame:
        """Return the pairs affected by the new rows, enriched with everything but vector data."""
        new_interactions = interactions.filter_has_point(
            interactions.with_ids(log)
        ).select(*USER_ITEM_KEY, *_SELECTED_INTERACTION_COLUMNS)
        unblocked_pairs = self._awaited.at(by_address(vectors)).select(*USER_ITEM_KEY)
        referenced_pairs = materialize(
            new_interactions.unionByName(unblocked_pairs, allowMissingColumns=True)
        )
        item_ids = referenced_pairs.select("item_id").union(
            categories.select("item_id")
        )

        history = _filter_waitlist_history(self._pairs.near(item_ids))
        history = flag_members(history, categories, ["item_id"], "listed", hot=True)
        history = flag_members(
            history, referenced_pairs, USER_ITEM_KEY, "named"
        ).filter("listed OR named")
        pending_pairs = _get_pending_pairs(history).withColumn(
            "before", F.struct(*_SELECTED_INTERACTION_COLUMNS, "state")
        )
        candidates = materialize(pending_pairs).unionByName(
            interactions.filter_has_point(referenced_pairs), True
        )
        pairs = (
            candidates.groupBy(*USER_ITEM_KEY)
            .agg(
                F.min(F.struct(*_SELECTED_INTERACTION_COLUMNS)).alias("choice"),
                F.max("before").alias("before"),
            )
            .select(*USER_ITEM_KEY, "choice.*", "before")
        )
        keys_by_sink = {
            sink: self._recorded(sinks, sink, USER_ITEM_KEY, candidates)
            for sink in USER_INDEX_COLUMNS
        }
        for sink, keys in keys_by_sink.items():
            pairs = flag_members(pairs, keys, USER_ITEM_KEY, f"in_{sink}")

        stored_categories = self._categories.near(item_ids).withColumnRenamed(
            "item_id", "id"
        )
        item_categories = interactions.item_categories(stored_categories).withColumn(
            "in_catalog", F.lit(True)
        )
        return lookup(pairs, item_categories, ["item_id"], "left").fillna(
            {"in_catalog": False}
        )

    def _settle(
        self, affected_pairs: DataFrame, run_no: int, publisher: Publisher
    ) -> None:
        """Publish eligible pairs, then record the new states. The final write commits the run."""
        vectors = materialize(
            self._vectors.fetch(interactions.vector_keys(affected_pairs))
        )
        listings = batches.vector_listings(vectors).withColumn(
            "has_vector", F.lit(True)
        )
        enriched_pairs = lookup(
            affected_pairs, listings, VECTOR_JOIN_KEY, "left"
        ).fillna({"has_vector": False})
        existing_listings = self._recorded(
            publisher.sinks, "ledger", USER_LISTING_KEY, affected_pairs
        )
        candidates = batches.choose_listings(enriched_pairs, existing_listings)
        selection_metrics = ObservedMetrics(
            candidates.filter("publish"), n_winners=F.count("*")
        )
        selected_pairs = materialize(selection_metrics.rows)

        label = self._label(run_no)
        if selection_metrics["n_winners"]:
            publisher.publish(batches.build_item_batch(selected_pairs, vectors), label)
        batch = publisher.staged_batch(label)
        enriched_pairs = flag_members(
            flag_members(enriched_pairs, selected_pairs, USER_ITEM_KEY, "won"),
            batch,
            USER_ITEM_KEY,
            "in_batch",
        )
        states = enriched_pairs.withColumns(
            {"state": _derive_state(), "previous_state": F.col("before.state")}
        )
        states = materialize(states)

        self._awaited.add(
            states.dropna(subset="category_type").filter("NOT in_batch"), run_no
        )
        has_changed = ~F.struct(*_SELECTED_INTERACTION_COLUMNS, "state").eqNullSafe(
            F.col("before")
        )
        self._pairs.add(states.filter(has_changed), run_no)


def _get_state_transitions(history: DataFrame) -> DataFrame:
    transitions = history.filter(~F.col("state").eqNullSafe(F.col("previous_state")))
    return transitions.select(
        F.col("delivery").alias("run_no"), *USER_ITEM_KEY, "previous_state", "state"
    )


def _filter_waitlist_history(history: DataFrame) -> DataFrame:
    """Keep rows that add, update or remove a waitlist entry. Most pairs are never waitlisted."""
    return history.filter(
        F.col("previous_state").isNotNull() | ~F.col("state").isin(*TERMINAL_STATES)
    )


def _get_pending_pairs(history: DataFrame) -> DataFrame:
    latest = first_per_key(history, USER_ITEM_KEY, [F.desc("delivery")])
    return latest.filter(~F.col("state").isin(*TERMINAL_STATES)).select(
        *USER_ITEM_KEY, *_SELECTED_INTERACTION_COLUMNS, "state"
    )


def _is_recorded() -> Column:
    return F.col("in_ledger") | F.col("in_serving")


def _derive_state() -> Column:
    return (
        F.when(F.col("in_batch"), "published")
        .when(_is_recorded(), "published_elsewhere")
        .when(~F.col("in_catalog"), "no_catalog")
        .when(~F.col("has_vector"), "no_vector")
        .when(F.col("listing_id").isNull(), "no_listing")
        .when(F.col("won"), "refused")
        .otherwise("repeat")
    )
