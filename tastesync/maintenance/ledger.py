"""Maintenance jobs for the ledger and the serving rows it references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty, all_non_empty
from tastesync.operators.joins import lookup, anti_join
from tastesync.operators.ranking import first_per_key
from tastesync.plans.interactions import with_ids
from tastesync.scratch import materialize
from tastesync.sources.schemas import USER_ITEM_KEY, VECTOR_KEY
from tastesync.sync.sinks import Sinks


def compact_ledger(sinks: Sinks) -> None:
    """Deduplicate retried appends to one row per published vector, counted in ``n_appends``."""
    compacted = (
        sinks.ledger.read()
        .groupBy("user_id", "id", "item_id", "query_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.min(null_if_empty("listing_id")).alias("listing_id"),
            F.sum(F.coalesce("n_appends", F.lit(1))).alias("n_appends"),
        )
    )
    sinks.ledger.replace(compacted)


def backfill_listings(sinks: Sinks, item_vectors: DataFrame) -> DataFrame:
    """Backfill listing ids on item rows from the user vector, falling back to the item vector.

    A ledger row without a listing id cannot prevent its listing from being republished.
    Returns the updated ledger, with each backfilled id's source table in ``filled_from``.
    """
    ledger = sinks.ledger.read()
    user_listings = sinks.user_vectors.read().select(
        F.col("namespace").alias("user_id"),
        "id",
        null_if_empty("metadata.listing_id").alias("own"),
    )
    item_listings = item_vectors.groupBy("id").agg(
        F.min(null_if_empty("metadata.listing_id")).alias("other")
    )
    joined = lookup(
        lookup(ledger, user_listings, ["user_id", "id"], "left"),
        item_listings,
        ["id"],
        "left",
    )

    needs_backfill = all_non_empty("item_id") & ~all_non_empty("listing_id")
    source_table = F.when(all_non_empty("own"), "user_vectors").when(
        all_non_empty("other"), "item_vectors"
    )
    backfilled = joined.withColumns(
        {
            "listing_id": F.coalesce(
                F.when(needs_backfill, F.coalesce("own", "other")), "listing_id"
            ),
            "filled_from": F.when(needs_backfill, source_table),
        }
    )
    backfilled = materialize(backfilled.select(*ledger.columns, "filled_from"))
    sinks.ledger.replace(backfilled)
    return backfilled


def repair_serving(sinks: Sinks) -> DataFrame:
    """Insert and return missing serving rows for user-item pairs with a ledger row and a vector.

    Syncs never retry these pairs because the ledger marks them as processed.
    """
    ledger_points = (
        with_ids(sinks.ledger.read())
        .groupBy(*USER_ITEM_KEY, F.col("id").alias("point_id"))
        .agg(F.min("created_at").alias("created_at"))
    )
    stored_points = (
        sinks.user_vectors.read().select(*VECTOR_KEY).toDF("user_id", "point_id")
    )
    missing = anti_join(ledger_points, sinks.serving.read(), USER_ITEM_KEY, hot=True)
    recoverable = lookup(missing, stored_points, stored_points.columns, "left_semi")
    earliest = first_per_key(
        recoverable, USER_ITEM_KEY, [F.asc_nulls_last("created_at"), "point_id"]
    )
    new_rows = materialize(earliest.select(*USER_ITEM_KEY, "point_id"))
    sinks.serving.append(new_rows)
    return new_rows
