"""Maintenance jobs over a directory of input tables.

Each job modifies copies of the tables under ``out_dir``, which defaults to a new directory on
shared storage.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tastesync.encoders.base import Encoder
from tastesync.encoders.token_table import TokenTableEncoder
from tastesync.functions.time import timestamp_ntz_lit, utc_now
from tastesync.maintenance import collections, faulty_runs, item_index, ledger
from tastesync.plans.interactions import read_interaction_log
from tastesync.scratch import new_scratch_path
from tastesync.sources import schemas
from tastesync.sources.images import Fetcher, table_fetcher
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY, VECTOR_KEY
from tastesync.sources.tables import FolderTable
from tastesync.sources.vector_store import VectorClientFactory
from tastesync.sync.sinks import SINK_NAMES, Sinks


def serving_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore and return the serving rows lost by runs that failed after their ledger write."""
    sinks = Sinks.copied(Inputs(spark, data_dir), out_dir, *SINK_NAMES)
    added_df = ledger.repair_serving(sinks)
    return sinks.serving.replace(sinks.serving.read()).join(
        added_df, list(USER_ITEM_KEY), "left_semi"
    )


def ledger_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the ledger to one row per published vector and return the result."""
    sinks = Sinks.copied(Inputs(spark, data_dir), out_dir, "ledger")
    ledger.compact_ledger(sinks)
    return sinks.ledger.read().select(
        "user_id", "id", "item_id", "query_id", "created_at", "listing_id", "n_appends"
    )


def ledger_listing_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill listing ids on old ledger rows.

    Returns all ledger rows, with the source of each backfilled value in ``filled_from``.
    """
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, "user_vectors", "ledger")
    backfilled_df = ledger.backfill_listings(sinks, inputs["item_vectors"])
    return backfilled_df.select(*schemas.LEDGER.names, "filled_from")


def duplicate_listing_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate vectors by user and listing, and return the deleted vectors."""
    sinks = Sinks.copied(Inputs(spark, data_dir), out_dir, *SINK_NAMES)
    return collections.remove_duplicate_listings(sinks)


def stale_vector_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate updated embeddings and metadata to user vectors and return the refreshed rows."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, "user_vectors")
    refreshed_df = collections.refresh_stale_copies(sinks, inputs["item_vectors"])
    metadata_cols = (f"metadata.{name}" for name in ("item_id", "price", "updated_at"))
    user_vectors_df = sinks.user_vectors.replace(sinks.user_vectors.read())
    stored_df = user_vectors_df.join(refreshed_df, list(VECTOR_KEY), "left_semi")
    return stored_df.select(*VECTOR_KEY, "embedding", *metadata_cols)


def query_vector_reencode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Re-encode users' query texts with the current model and return the changed vectors."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, "user_vectors")
    encoder = encoder or TokenTableEncoder(inputs["encoder_weights"])
    changed_df = collections.reencode_query_texts(sinks, encoder)
    return changed_df.select(*VECTOR_KEY, "metadata.query_id", "embedding")


def lost_vector_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore and return item vectors that are in the ledger but missing from the collections."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, "user_vectors", "ledger")
    source_dfs = inputs["item_catalog"], inputs["item_vectors"]
    restored_df = collections.restore_lost_vectors(sinks, *source_dfs)
    return restored_df.select(
        *VECTOR_KEY, "metadata.item_id", "metadata.listing_id", "embedding"
    )


def mixed_up_vector_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair sink rows written with another row's item id or vector and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    return faulty_runs.repair_mix_ups(
        sinks, read_interaction_log(inputs), inputs["item_vectors"]
    )


def sync_run_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Roll back everything published at or after ``since`` in all sinks.

    Returns the deleted row counts per user.
    """
    return faulty_runs.roll_back(
        Sinks.copied(Inputs(spark, data_dir), out_dir, *SINK_NAMES), since
    )


def retired_item_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete items no longer in the catalog from the collections and the serving table.

    Returns row counts per affected user.
    """
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, "user_vectors", "serving")
    return collections.purge_retired_items(sinks, inputs["item_catalog"])


def inactive_user_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    active_since: datetime = datetime(2025, 2, 15),
) -> DataFrame:
    """Delete inactive users from all three sinks and return the deleted row counts per user."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    activity_logs = [inputs[name] for name in collections.ACTIVITY_LOG_TABLES]
    return collections.purge_inactive_users(sinks, activity_logs, active_since)


def vector_namespace_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move item vectors to the namespace the sync expects and return the misplaced vectors."""
    inputs = Inputs(spark, data_dir)
    return item_index.repair_namespaces(
        _copy_item_index(inputs, out_dir), inputs["item_catalog"]
    )


def item_vector_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetcher: Fetcher | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Backfill missing listing vectors from the image, falling back to the title."""
    inputs = Inputs(spark, data_dir)
    added_df = item_index.backfill_item_vectors(
        _copy_item_index(inputs, out_dir),
        inputs["item_catalog"],
        fetcher or table_fetcher(inputs["image_files"]),
        encoder or TokenTableEncoder(inputs["encoder_weights"]),
        utc_now(),
    )
    return added_df.select("metadata.listing_id", "namespace", "origin", "embedding")


def _copy_item_index(inputs: Inputs, out_dir: str | None) -> FolderTable:
    path = f"{out_dir or new_scratch_path(inputs.spark, 'index')}/item_vectors"
    return FolderTable(
        inputs.spark, path, schemas.ITEM_VECTORS, VECTOR_KEY, inputs["item_vectors"]
    )
