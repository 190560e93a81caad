"""Sync jobs for stored item vectors, query texts and item photos.

Each job rescans its sources and skips rows that are already in the sinks. There is no time filter,
so a late-arriving interaction, catalog row or vector is published by the first run that sees it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.encoders.base import Encoder
from tastesync.encoders.embedding import (
    embed_urls,
    join_url_embeddings,
    with_text_embedding,
)
from tastesync.functions.keys import all_non_empty
from tastesync.operators.joins import lookup, anti_join
from tastesync.operators.metrics import ObservedMetrics
from tastesync.operators.ranking import first_per_key
from tastesync.plans import batches, datasets, interactions, reports, searches
from tastesync.scratch import materialize
from tastesync.session import dense_files
from tastesync.sources import schemas
from tastesync.sources.images import Fetcher
from tastesync.sources.schemas import USER_ITEM_KEY, USER_LISTING_KEY, USER_QUERY_KEY
from tastesync.sources.tables import empty_table
from tastesync.sync.publisher import Publisher
from tastesync.sync.sinks import find_rows_missing_ids, reject

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    users_attempted: int
    users_succeeded: int
    rows_inserted: int
    success_rate: float


@dataclass(frozen=True)
class ItemSyncResult:
    """The published batch, per-user counts and run totals of an item sync."""

    batch: DataFrame
    users: DataFrame
    summary: RunSummary


def sync_items(
    log: DataFrame,
    catalog: DataFrame,
    item_vectors: DataFrame | Callable[[DataFrame], DataFrame],
    publisher: Publisher,
) -> ItemSyncResult:
    """Copy the vector of every newly clicked or saved item into its user's collection.

    A single scan of the logs produces both the pending pairs and the rejects.

    For a store that cannot be scanned, pass ``item_vectors`` as a function that takes a DataFrame
    of ``(namespace, id)`` keys and returns the matching vectors. Only pending pairs are looked up.
    A batch resumed from an earlier run counts towards this run. The totals are observed while the
    per-user counts are written, so they need no extra Spark job.
    """
    with dense_files(publisher.sinks.spark):
        return _run_item_sync(log, catalog, item_vectors, publisher)


def _run_item_sync(
    log: DataFrame,
    catalog: DataFrame,
    item_vectors: DataFrame | Callable[[DataFrame], DataFrame],
    publisher: Publisher,
) -> ItemSyncResult:
    resumed_batch = publisher.finish_pending()
    sinks = publisher.sinks
    unprocessed = interactions.filter_unprocessed_log(
        log, sinks.keys("ledger", USER_ITEM_KEY), sinks.keys("serving", USER_ITEM_KEY)
    )
    if not isinstance(item_vectors, DataFrame):
        vector_keys = interactions.pending_vector_keys(
            unprocessed.pairs.filter("NOT in_serving"), catalog
        )
        item_vectors = item_vectors(materialize(vector_keys))

    pairs = unprocessed.pairs.withColumn("in_ledger", F.lit(False))
    enriched_pairs = batches.with_facts(pairs, catalog, item_vectors)
    selection_metrics = ObservedMetrics(
        batches.choose_listings(enriched_pairs, sinks.keys("ledger", USER_LISTING_KEY)),
        n_winners=F.count_if("publish"),
    )
    candidates = materialize(selection_metrics.rows)
    selected_pairs = candidates.filter("publish")
    reject(
        sinks.rejects,
        "interactions",
        find_rows_missing_ids(unprocessed.unnamed, *USER_ITEM_KEY),
    )
    if not selection_metrics["n_winners"]:
        batch = empty_table(sinks.spark, schemas.BATCH)
    else:
        batch = publisher.publish(
            batches.build_item_batch(selected_pairs, item_vectors)
        )

    resumed_counts = resumed_batch.select(
        "user_id", *(F.lit(1).alias(name) for name in ("n_pending", "n_fetched"))
    )
    batch = batch.unionByName(resumed_batch)
    user_report = reports.build_user_report(
        candidates.unionByName(resumed_counts, allowMissingColumns=True), batch
    )
    run_metrics = ObservedMetrics(user_report, **reports.run_totals())
    user_report = materialize(run_metrics.rows)
    attempted = run_metrics["users_attempted"]
    succeeded = run_metrics["users_succeeded"]
    success_rate = succeeded / attempted if attempted else 0.0
    summary = RunSummary(
        attempted, succeeded, run_metrics["rows_inserted"], success_rate
    )
    logger.info("item sync finished: %s", summary)
    return ItemSyncResult(batch, user_report, summary)


def sync_query_texts(
    log: DataFrame,
    pin_column: str,
    word_threshold: int,
    encoder: Encoder,
    publisher: Publisher,
) -> DataFrame:
    """Embed and publish the pending queries with more than ``word_threshold`` words.

    Queries are written to the vector table and the ledger, but not to the serving table. Returns
    the published batch.
    """
    publisher.finish_pending()
    sinks = publisher.sinks
    reject(sinks.rejects, "queries", find_rows_missing_ids(log, "user_id"))
    valid_queries = log.filter(all_non_empty("user_id"))
    pending_queries = searches.pending_queries(
        valid_queries, sinks.keys("ledger", USER_QUERY_KEY), pin_column
    )
    points = datasets.text_points(pending_queries, word_threshold)
    return publisher.publish(with_text_embedding(points, encoder))


def sync_item_photos(
    image_rows: DataFrame, fetcher: Fetcher, encoder: Encoder, publisher: Publisher
) -> DataFrame:
    """Embed the photos of unserved items and publish one vector per user and listing.

    Downloads are skipped for pairs that are already served and listings the user already has.
    Photos are embedded before deduplication, so a broken photo cannot displace a valid one.
    Returns the published batch.
    """
    publisher.finish_pending()
    sinks = publisher.sinks
    id_columns = (*USER_ITEM_KEY, "listing_id")
    pending = image_rows.filter(all_non_empty(*id_columns)).distinct()
    pending = anti_join(
        pending, sinks.keys("serving", USER_ITEM_KEY), USER_ITEM_KEY, hot=True
    )
    pending = anti_join(
        pending, sinks.keys("ledger", USER_LISTING_KEY), USER_LISTING_KEY, hot=True
    )
    pending = materialize(pending)
    photo_embeddings = embed_urls(pending.select("image_location"), fetcher, encoder)
    outcomes = join_url_embeddings(pending, photo_embeddings.drop("embedding"))

    is_ok = F.col("outcome") == "ok"
    failed = outcomes.filter(~is_ok).select(
        *image_rows.columns, F.col("outcome").alias("reason")
    )
    reject(
        sinks.rejects,
        "images",
        find_rows_missing_ids(image_rows, *id_columns).unionByName(failed),
    )

    first_per_item = first_per_key(
        outcomes.filter(is_ok), USER_ITEM_KEY, ["listing_id", "image_location"]
    )
    first_per_listing = first_per_key(
        first_per_item, USER_LISTING_KEY, ["item_id"]
    ).select(*image_rows.columns)
    points = datasets.as_points(first_per_listing, "image")
    return publisher.publish(lookup(points, photo_embeddings, ["image_location"]))
