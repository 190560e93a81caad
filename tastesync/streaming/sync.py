"""Streaming sync jobs, which publish through the same resumable writes as the batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tastesync.encoders.base import Encoder
from tastesync.encoders.embedding import with_image_embedding
from tastesync.files import Folder
from tastesync.functions.keys import all_non_empty
from tastesync.operators.counts import union_all
from tastesync.operators.crowding import CrowdedKeys
from tastesync.operators.joins import flag_members, distinct_keys, lookup, anti_join
from tastesync.operators.ranking import first_per_key
from tastesync.plans.batches import build_item_batch, vector_listings
from tastesync.plans.datasets import VECTOR_JOIN_KEY, as_points, with_stored_vector
from tastesync.plans.interactions import (
    CLICK,
    SAVE,
    union_interaction_logs,
    with_ids,
    filter_has_point,
)
from tastesync.plans.searches import unprocessed_queries
from tastesync.scratch import materialize
from tastesync.sources.images import Fetcher
from tastesync.sources.input_index import InputIndex
from tastesync.sources.inputs import Inputs
from tastesync.sources.key_index import ShardIndex
from tastesync.sources.schemas import (
    ITEM_VECTORS,
    USER_ITEM_KEY,
    TEXT,
    TIME,
    USER_LISTING_KEY,
    USER_QUERY_KEY,
    build_struct,
)
from tastesync.sources.shards import ShardedTable
from tastesync.sources.tables import FolderTable, empty_table
from tastesync.streaming.job import StreamJob, Streams
from tastesync.sync.publisher import Publisher
from tastesync.sync.readback import published_queries
from tastesync.sync.sinks import USER_INDEX_COLUMNS, Sinks, find_rows_missing_ids

_INTERACTION_KEY = (*USER_ITEM_KEY, "point_id", "interaction_type")
_CANDIDATE_SCHEMA = build_struct(
    **dict.fromkeys(_INTERACTION_KEY, TEXT), received_at=TIME
)
_MATCHED_SCHEMA = build_struct(_CANDIDATE_SCHEMA, category_type=TEXT, listing_id=TEXT)
_DECISION_SCHEMA = build_struct(_MATCHED_SCHEMA, published=BooleanType())
_STATE_COLUMNS = (*USER_ITEM_KEY, "point_id", "listing_id", "published")

# Lookup tables that an interaction must match. Each maps to the interaction column that joins to
# the table's id, and the columns to read from the table.
_LOOKUP_TABLES = {
    "item_catalog": ("item_id", ("id", "category_type")),
    "item_vectors": ("point_id", ITEM_VECTORS.names),
}

_Copies = dict[str, ShardedTable | None]


class ItemSync(StreamJob):
    """Publishes each user and listing once, for the first interaction received that has a vector.

    A stream reads each row only once, so the job keeps its state in three append-only tables.
    An interaction with no catalog row or vector is stored in ``missed`` and retried whenever a new
    catalog row for its item or a new vector for its point arrives. Matches are stored in ``found``.
    ``decided`` holds each user-item pair's first eligible interaction, even if its listing was
    published for another pair; otherwise the result would depend on micro-batch boundaries.

    The decisions, the ledger and the serving table are indexed in ``n_shards`` shards by user,
    the catalog by item and the vectors by point. A micro-batch reads only the shards for its keys.
    A catalog or vector table that is not file-based cannot be read incrementally; in that case
    every micro-batch scans it in full and retries all pending interactions.
    """

    streamed = (CLICK, SAVE)

    def __init__(self, inputs: Inputs, folder: str, sinks: Sinks, n_shards: int = 256):
        super().__init__(inputs, folder)
        self._missed = self.table("missed", _CANDIDATE_SCHEMA)
        self._found = self.table("found", _MATCHED_SCHEMA)
        self._decided = self.table("decided", _DECISION_SCHEMA)
        self._n_shards = n_shards
        self._decisions = self._index(
            self._decided, "decided", _STATE_COLUMNS, "user_id"
        )
        self._publisher = Publisher(sinks)

    def changes(self, streams: Streams) -> DataFrame:
        return union_interaction_logs(streams[CLICK], streams[SAVE])

    def apply(self, changes: DataFrame, label: str) -> None:
        self._publisher.finish_pending()
        sinks = self._publisher.sinks
        sinks.reject_few(
            "interactions",
            find_rows_missing_ids(changes, *USER_ITEM_KEY),
            self._n_shards,
        )

        is_rerun = label in self._found.labels()
        sharded_lookups = {name: self._copy_of(name) for name in _LOOKUP_TABLES}
        retries = self._woken(sharded_lookups)
        candidates = materialize(
            filter_has_point(with_ids(changes))
            .select(*_CANDIDATE_SCHEMA.names)
            .union(retries)
            .groupBy(*_INTERACTION_KEY)
            .agg(F.min("received_at").alias("received_at"))
        )
        catalog = self._rows_for(candidates, "item_catalog", sharded_lookups)
        vectors = self._rows_for(candidates, "item_vectors", sharded_lookups)
        # Retries matched by an earlier attempt are no longer candidates, but may still be undecided.
        users = candidates.select("user_id").union(
            self._found.written({label}).select("user_id")
        )
        ledger = sinks.near(
            "ledger", USER_INDEX_COLUMNS["ledger"], users, self._n_shards
        )
        serving = sinks.near(
            "serving", USER_INDEX_COLUMNS["serving"], users, self._n_shards
        )
        prior_decisions = self._decisions.near(users)
        processed = union_all(
            df.select(*USER_ITEM_KEY) for df in (ledger, serving, prior_decisions)
        )
        undecided = anti_join(candidates, processed, USER_ITEM_KEY, hot=True)
        joined = materialize(_try_categories(undecided, catalog, vectors))
        failed_lookups = distinct_keys(
            joined.filter("has_vector IS NULL"), _CANDIDATE_SCHEMA.names
        )
        missed = anti_join(
            failed_lookups,
            joined.filter("has_vector AND n_categories > 1"),
            _INTERACTION_KEY,
        )
        # Each write is keyed by the batch label, so a rerun resumes from the results already stored.
        self._missed.append(anti_join(missed, retries, _CANDIDATE_SCHEMA.names), label)
        found = self._found.append(joined.filter("has_vector"), label)
        decided = self._decided.append(_decide(found, ledger, prior_decisions), label)
        to_publish = decided.filter("published")
        source_vectors = self._rows_for(to_publish, "item_vectors", sharded_lookups)
        self._publisher.publish(
            build_item_batch(
                to_publish, source_vectors, prior_decisions.filter("published")
            ),
            label,
        )
        for name, sharded_table in sharded_lookups.items():
            if sharded_table and not is_rerun:
                (self._tried_against(name) / str(sharded_table.last_delivery())).touch()

    def result(self) -> DataFrame:
        published = self._decided.read().filter("published")
        return with_stored_vector(published, self.inputs.read("item_vectors")).select(
            *USER_ITEM_KEY, "point_id", "listing_id", "received_at", "embedding"
        )

    def waiting(self) -> DataFrame:
        """Return the pending interactions, whose catalog row or vector has not arrived yet."""
        unmatched = anti_join(
            self._missed.read().distinct(), self._found.read(), _INTERACTION_KEY
        )
        return anti_join(unmatched, self._decided.read(), USER_ITEM_KEY)

    def _copy_of(self, name: str) -> ShardedTable | None:
        folder, (_, columns) = f"{self.folder}/inputs/{name}", _LOOKUP_TABLES[name]
        return InputIndex(
            self.inputs, name, folder, columns, self._n_shards, "id"
        ).current()

    def _rows_for(
        self, interactions: DataFrame, name: str, sharded_lookups: _Copies
    ) -> DataFrame:
        """Return a superset of the catalog or vector rows that these interactions reference."""
        join_key, columns = _LOOKUP_TABLES[name]
        if sharded_table := sharded_lookups[name]:
            return sharded_table.near(
                interactions.select(F.col(join_key).alias("id"))
            ).drop("delivery")
        return self.inputs.read(name, *columns, keep_extra=True).select(*columns)

    def _woken(self, sharded_lookups: _Copies) -> DataFrame:
        """Return the pending interactions to retry because their item or point has a new row."""
        if not all(sharded_lookups.values()):
            return self.waiting()
        retry_dfs = []
        for name, (join_key, _) in _LOOKUP_TABLES.items():
            last_processed = max(map(int, self._tried_against(name).names()), default=0)
            if (
                last_processed < sharded_lookups[name].last_delivery()
                and self._missed.labels()
            ):
                new_keys = (
                    sharded_lookups[name]
                    .since(last_processed)
                    .select(F.col("id").alias(join_key))
                    .distinct()
                )
                missed = self._index(
                    self._missed, "missed", _CANDIDATE_SCHEMA.names, join_key
                ).near(new_keys)
                retry_dfs.append(
                    lookup(missed, new_keys, [join_key], "left_semi").select(
                        *_CANDIDATE_SCHEMA.names
                    )
                )
        if not retry_dfs:
            return empty_table(self.spark, _CANDIDATE_SCHEMA)
        retry_candidates = materialize(union_all(retry_dfs).distinct())
        found = self._index(self._found, "found", _INTERACTION_KEY, "user_id").near(
            retry_candidates
        )
        return materialize(anti_join(retry_candidates, found, _INTERACTION_KEY))

    def _index(
        self, table: FolderTable, name: str, columns: Sequence[str], shard_key: str
    ) -> ShardIndex:
        return ShardIndex(
            table, f"{self.folder}/{name}", columns, self._n_shards, shard_key
        )

    def _tried_against(self, name: str) -> Folder:
        """Return the directory of marker files for the table's deliveries processed for retries."""
        return Folder(self.spark, f"{self.folder}/tried_against/{name}")


def _try_categories(
    interactions: DataFrame, catalog: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return one row per interaction and item category, with ``has_vector`` and the listing."""
    categories = catalog.toDF("item_id", "category_type").distinct()
    n_categories = F.count("*").over(Window.partitionBy("item_id"))
    categories = categories.withColumn("n_categories", n_categories)
    listings = vector_listings(vectors).withColumn("has_vector", F.lit(True))
    categorized = lookup(interactions, categories, ["item_id"], "left")
    return lookup(categorized, listings, VECTOR_JOIN_KEY, "left")


def _decide(
    found: DataFrame, ledger: DataFrame, prior_decisions: DataFrame
) -> DataFrame:
    """Return each pair's first eligible interaction, ``published`` if also first for its listing.

    Most interactions are unique on both pair and listing, and are accepted without a shuffle.
    """
    with_listing, *history = (
        df.filter(all_non_empty("listing_id"))
        for df in (found, ledger, prior_decisions)
    )
    duplicate_listings = CrowdedKeys(USER_LISTING_KEY, 1, with_listing, *history)
    flagged = CrowdedKeys(USER_ITEM_KEY, 1, with_listing).flag(
        duplicate_listings.flag(with_listing, "listing"), "pair"
    )
    has_conflict = F.col("listing") | F.col("pair")
    unique, conflicts = (
        flagged.filter(cond).select(*found.columns)
        for cond in (~has_conflict, has_conflict)
    )
    resolved = _flag_pairs_to_publish(
        conflicts, *map(duplicate_listings.among, history)
    )
    return resolved.unionByName(unique.withColumn("published", F.lit(True)))


def _flag_pairs_to_publish(
    found: DataFrame, ledger: DataFrame, prior_decisions: DataFrame
) -> DataFrame:
    # If this stream already published the listing, keep the interaction but flag it as unpublished.
    external_listings = anti_join(
        ledger.select(*USER_LISTING_KEY), prior_decisions, USER_LISTING_KEY, hot=True
    )
    eligible = anti_join(found, external_listings, USER_LISTING_KEY, hot=True)
    arrival_order = ["received_at", "interaction_type"]
    first_per_pair = materialize(
        first_per_key(
            eligible, USER_ITEM_KEY, [*arrival_order, "point_id", "category_type"]
        )
    )
    new_listings = anti_join(
        first_per_pair, prior_decisions, USER_LISTING_KEY, hot=True
    )
    to_publish = first_per_key(
        new_listings, USER_LISTING_KEY, [*arrival_order, "item_id"]
    )
    return flag_members(first_per_pair, to_publish, USER_ITEM_KEY, "published")


class PhotoSearchSync(StreamJob):
    """Embeds the photo of every search not yet in the ledger, and publishes the vector.

    The ledger is indexed in ``n_shards`` shards by user; a micro-batch reads only its users' shards.
    """

    streamed = ("search_queries",)

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        sinks: Sinks,
        fetcher: Fetcher,
        encoder: Encoder,
        n_shards: int = 256,
    ):
        super().__init__(inputs, folder)
        self._published = self.table(
            "published", build_struct(user_id=TEXT, query_id=TEXT)
        )
        self._publisher = Publisher(sinks)
        self._fetcher = fetcher
        self._encoder = encoder
        self._n_shards = n_shards

    def changes(self, streams: Streams) -> DataFrame:
        return streams["search_queries"].filter(all_non_empty("user_id", "image_url"))

    def apply(self, changes: DataFrame, label: str) -> None:
        self._publisher.finish_pending()
        sinks = self._publisher.sinks
        processed = sinks.near("ledger", USER_QUERY_KEY, changes, self._n_shards)
        searches = unprocessed_queries(changes.distinct(), processed)
        # A query vector's metadata includes the text only if the vector was computed from it.
        points = as_points(searches.drop("text"), "photo")
        embedded = with_image_embedding(
            points, "image_url", self._fetcher, self._encoder
        )

        is_ok = F.col("outcome") == "ok"
        failed = embedded.filter(~is_ok).select(
            "metadata.*", F.col("outcome").alias("reason")
        )
        sinks.reject_few("photo_searches", failed, self._n_shards)
        self._published.append(
            self._publisher.publish(embedded.filter(is_ok), label), label
        )

    def result(self) -> DataFrame:
        published = published_queries(self._publisher.sinks, self._published.labels())
        return published.select(*USER_QUERY_KEY, "metadata.image_url", "embedding")
