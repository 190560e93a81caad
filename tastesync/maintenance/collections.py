"""Maintenance jobs that refresh, restore, deduplicate and purge users' vector collections."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.encoders.base import Encoder
from tastesync.encoders.embedding import with_text_embedding
from tastesync.functions.keys import null_if_empty, all_non_empty
from tastesync.functions.metadata import upsert_metadata_entries
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.functions.vectors import distance
from tastesync.operators.counts import count_by_key, union_all
from tastesync.operators.joins import lookup, anti_join
from tastesync.operators.ranking import first_per_key
from tastesync.plans.batches import vector_records
from tastesync.plans.datasets import with_stored_vector
from tastesync.plans.interactions import with_ids
from tastesync.scratch import materialize
from tastesync.sources.schemas import (
    ITEM_METADATA,
    USER_ITEM_KEY,
    USER_LISTING_KEY,
    USER_POINT_KEY,
    VECTOR_KEY,
)
from tastesync.sync.sinks import Sinks, count_rows_per_user

# A row in any of these logs counts as user activity.
ACTIVITY_LOG_TABLES = ("click_out", "saved", "search_queries", "pin_queries")

# Tolerance for differences between embeddings from two runs of the same model.
SAME_VECTOR_DISTANCE = 1e-5


def refresh_stale_copies(sinks: Sinks, item_vectors: DataFrame) -> DataFrame:
    """Propagate item vector updates to stale user copies and return the refreshed vectors."""
    updated_at = F.col("metadata.updated_at")
    latest = first_per_key(
        item_vectors.filter(updated_at.isNotNull()),
        ["id"],
        [updated_at.desc(), "namespace"],
    )
    sources = latest.select("id", F.struct("embedding", "metadata.*").alias("source"))
    stale = lookup(sinks.user_vectors.read(), sources, ["id"]).filter(
        updated_at.isNull() | (updated_at < F.col("source.updated_at"))
    )
    updates = {name: F.col("source")[name] for name in ITEM_METADATA.names}
    metadata = upsert_metadata_entries(stale, **updates).alias("metadata")
    refreshed = materialize(stale.select(*VECTOR_KEY, "source.embedding", metadata))
    sinks.user_vectors.upsert(refreshed)
    return refreshed


def reencode_query_texts(sinks: Sinks, encoder: Encoder) -> DataFrame:
    """Re-embed text queries after a model change and return the vectors that changed.

    Embeddings from different models are not comparable, so old ones would distort the user's taste
    profile. Vectors from image searches have no text and are left unchanged.
    """
    queries = (
        sinks.user_vectors.read()
        .filter(F.col("metadata.query_id").isNotNull())
        .select(
            *VECTOR_KEY, "metadata", "metadata.text", F.col("embedding").alias("stored")
        )
    )
    embedded = with_text_embedding(queries, encoder)
    is_unchanged = F.coalesce(
        distance("stored", "embedding") <= SAME_VECTOR_DISTANCE, F.lit(False)
    )
    changed = materialize(
        embedded.filter(~is_unchanged).select(*VECTOR_KEY, "embedding", "metadata")
    )
    sinks.user_vectors.upsert(changed)
    return changed


def restore_lost_vectors(
    sinks: Sinks, catalog: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Restore and return item vectors that are in the ledger but missing from the collections.

    Syncs never retry them because the ledger marks them as processed. As in a sync, vectors are
    looked up in their item's categories, so items removed from the catalog are not restored. A
    vector must match the ledger's listing id, if set, and must not duplicate a user's listing.
    """
    existing = sinks.user_vectors.read().select(*VECTOR_KEY, "metadata.listing_id")
    existing = existing.toDF(*USER_POINT_KEY, "listing_id")
    ledger_points = (
        with_ids(sinks.ledger.read())
        .groupBy(*USER_ITEM_KEY, F.col("id").alias("point_id"))
        .agg(F.min(null_if_empty("listing_id")).alias("recorded_listing"))
    )
    categories = catalog.select(
        F.col("id").alias("item_id"), "category_type"
    ).distinct()
    missing = lookup(
        anti_join(ledger_points, existing, USER_POINT_KEY), categories, ["item_id"]
    )
    candidates = with_stored_vector(missing, item_vectors).select(
        "*", "metadata.listing_id"
    )
    listing_matches = null_if_empty("listing_id") == F.coalesce(
        "recorded_listing", "listing_id"
    )
    matched = first_per_key(
        candidates.filter(listing_matches), USER_POINT_KEY, ["item_id", "category_type"]
    )
    new_listings = anti_join(matched, existing, USER_LISTING_KEY, hot=True)
    restored = materialize(
        vector_records(first_per_key(new_listings, USER_LISTING_KEY, ["point_id"]))
    )
    sinks.user_vectors.upsert(restored)
    return restored


def remove_duplicate_listings(sinks: Sinks) -> DataFrame:
    """Keep the earliest published vector per user and listing, and return the deleted duplicates."""
    vectors = sinks.user_vectors.read()
    listing_points = vectors.select(*VECTOR_KEY, "metadata.listing_id").toDF(
        *USER_POINT_KEY, "listing_id"
    )
    listing_points = listing_points.filter(all_non_empty("listing_id"))
    publish_times = (
        sinks.ledger.read()
        .groupBy("user_id", F.col("id").alias("point_id"))
        .agg(F.min("created_at").alias("published_at"))
    )
    earliest = first_per_key(
        listing_points.join(publish_times, list(USER_POINT_KEY), "left"),
        USER_LISTING_KEY,
        [F.asc_nulls_last("published_at"), "point_id"],
    ).select(*USER_LISTING_KEY, F.col("point_id").alias("kept_point_id"))
    duplicates = materialize(
        lookup(listing_points, earliest, USER_LISTING_KEY)
        .filter(F.col("point_id") != F.col("kept_point_id"))
        .select(*USER_POINT_KEY, "listing_id", "kept_point_id")
    )

    # Delete the vectors last: a rerun needs them to find the serving rows to delete.
    sinks.serving.replace(
        anti_join(sinks.serving.read(), duplicates, USER_POINT_KEY, hot=True)
    )
    duplicate_keys = duplicates.select(*USER_POINT_KEY).toDF(*VECTOR_KEY)
    sinks.user_vectors.replace(anti_join(vectors, duplicate_keys, VECTOR_KEY))
    return duplicates


def purge_retired_items(sinks: Sinks, catalog: DataFrame) -> DataFrame:
    """Delete vectors and serving rows of items no longer in the catalog. Return counts per user."""
    serving = sinks.serving.read()
    vectors = sinks.user_vectors.read().withColumns(
        {"user_id": F.col("namespace"), "item_id": F.col("metadata.item_id")}
    )
    stored_ids = (
        vectors.select("item_id")
        .union(serving.select("item_id"))
        .filter(all_non_empty("item_id"))
    )
    catalog_ids = catalog.select(F.col("id").alias("item_id"))
    # Materialize only the retired ids: as long as there are few, the joins shuffle no embeddings.
    retired_ids = materialize(
        anti_join(stored_ids.distinct(), catalog_ids, ["item_id"])
    )

    counts = count_by_key(
        ["user_id"],
        n_vectors_deleted=lookup(vectors, retired_ids, ["item_id"], "left_semi"),
        n_serving_deleted=lookup(serving, retired_ids, ["item_id"], "left_semi"),
        n_vectors=vectors,
    )
    report = materialize(
        counts.filter(F.col("n_vectors_deleted") + F.col("n_serving_deleted") > 0)
        .withColumn("n_vectors_left", F.col("n_vectors") - F.col("n_vectors_deleted"))
        .drop("n_vectors")
    )
    sinks.serving.replace(lookup(serving, retired_ids, ["item_id"], "left_anti"))
    sinks.user_vectors.replace(lookup(vectors, retired_ids, ["item_id"], "left_anti"))
    return report


def purge_inactive_users(
    sinks: Sinks, logs: Iterable[DataFrame], active_since: datetime
) -> DataFrame:
    """Delete users with no logged activity since ``active_since`` and return counts per user.

    Callers must also expire these users' log rows, or a later sync will republish them.
    """
    activity = union_all(log.select("user_id", "received_at") for log in logs)
    recent_activity = activity.filter(
        F.col("received_at") >= timestamp_ntz_lit(active_since)
    )
    vectors = sinks.user_vectors.read()
    ledger = sinks.ledger.read()
    serving = sinks.serving.read()
    inactive_users = materialize(
        anti_join(
            count_rows_per_user(vectors, ledger, serving), recent_activity, ["user_id"]
        )
    )

    for table, df, user_col in (
        (sinks.serving, serving, "user_id"),
        (sinks.user_vectors, vectors, "namespace"),
        (sinks.ledger, ledger, "user_id"),
    ):
        table.replace(
            lookup(
                df,
                inactive_users.select("user_id").toDF(user_col),
                [user_col],
                "left_anti",
            )
        )
    return inactive_users
