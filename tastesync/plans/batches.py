"""Select the pairs that a run publishes and build the records for the three sinks.

Selection uses ids only. Embeddings are joined last, so they cross the network only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty, pack_id, all_non_empty, unpack_id
from tastesync.functions.metadata import metadata_field
from tastesync.operators.crowding import CrowdedKeys
from tastesync.operators.joins import BucketedKeys, KeySet, flag_members, lookup
from tastesync.plans.datasets import VECTOR_JOIN_KEY, by_address, with_stored_vector
from tastesync.plans.interactions import item_categories, deduplicate_pairs, with_ids
from tastesync.scratch import materialize
from tastesync.sources.schemas import (
    LEDGER,
    USER_ITEM_KEY,
    SERVING,
    USER_LISTING_KEY,
    USER_POINT_KEY,
)


def vector_listings(item_vectors: DataFrame) -> DataFrame:
    """Return each item vector's join key and ``listing_id``, which is null if missing or empty."""
    listing_id = null_if_empty(metadata_field(item_vectors, "listing_id"))
    return by_address(item_vectors).select(
        *VECTOR_JOIN_KEY, listing_id.alias("listing_id")
    )


def pair_facts(
    log: DataFrame,
    catalog: DataFrame,
    item_vectors: DataFrame,
    ledger: KeySet,
    serving: KeySet,
) -> DataFrame:
    """Return one row per user-item pair in the log, with the columns that decide if it is published.

    These are its preferred interaction, its category, its vector's ``listing_id`` and the flags
    ``in_ledger``, ``in_serving``, ``in_catalog`` and ``has_vector``. Filters on the flags are
    pushed down below the later joins, so those joins process only the pairs that a caller keeps.
    """
    pairs = flag_members(
        deduplicate_pairs(with_ids(log)), ledger, USER_ITEM_KEY, "in_ledger"
    )
    return with_facts(
        flag_members(pairs, serving, USER_ITEM_KEY, "in_serving"), catalog, item_vectors
    )


def with_facts(
    pairs: DataFrame, catalog: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Like ``pair_facts``, for pairs that already have their interaction and sink flags."""
    pairs = pairs.withColumns({name: pack_id(name) for name in USER_POINT_KEY})
    listings = vector_listings(item_vectors).withColumn("point_id", pack_id("point_id"))
    for flag, lookup_table, join_key in (
        ("in_catalog", item_categories(catalog), ["item_id"]),
        ("has_vector", listings, VECTOR_JOIN_KEY),
    ):
        pairs = lookup(
            pairs, lookup_table.withColumn(flag, F.lit(True)), join_key, "left"
        )
        pairs = pairs.withColumn(flag, F.col(flag).isNotNull())
    return pairs.withColumns({name: unpack_id(name) for name in USER_POINT_KEY})


def is_pending() -> Column:
    """Match pair facts that have a point id and a catalog item, and are not in the ledger."""
    return F.col("point_id").isNotNull() & F.col("in_catalog") & ~F.col("in_ledger")


def listing_choices(facts: DataFrame, ledger: KeySet) -> DataFrame:
    """Deduplicate the pending pairs to one vector per user and listing.

    Returns one row per user and listing with its selected pair, and one row with a null listing
    for the user's other pending pairs. ``publish`` marks selected pairs whose listing is new to the
    user. ``n_pending`` and ``n_fetched`` count the pairs aggregated into each row, for run reports.
    """
    is_fetched = _is_fetched()
    count_columns = ("n_pending", "n_fetched")
    choices = (
        facts.filter(is_pending())
        .groupBy("user_id", F.when(is_fetched, F.col("listing_id")).alias("listing_id"))
        .agg(
            F.min(F.struct("interaction_type", "item_id", *VECTOR_JOIN_KEY)).alias(
                "winner"
            ),
            F.count("*").alias("n_pending"),
            F.count_if(is_fetched).alias("n_fetched"),
        )
    )
    should_publish = F.col("listing_id").isNotNull() & ~F.col("listing_in_ledger")
    return flag_members(choices, ledger, USER_LISTING_KEY, "listing_in_ledger").select(
        *USER_LISTING_KEY, "winner.*", *count_columns, should_publish.alias("publish")
    )


def choose_listings(facts: DataFrame, ledger: KeySet) -> DataFrame:
    """Like ``listing_choices``, but shuffle only pairs with a duplicate listing key.

    This materializes the pending pairs. A user can have several rows with a null listing.
    Hashes of the ledger's keys are also shuffled, which is cheaper than bucketing the pairs.
    """
    if isinstance(ledger, BucketedKeys):
        ledger = ledger.keys
    pending = materialize(facts.filter(is_pending()))
    tables_with_listing = (df.dropna(subset="listing_id") for df in (pending, ledger))
    duplicate_keys = CrowdedKeys(USER_LISTING_KEY, 1, *tables_with_listing)
    unique_rows, duplicate_rows = duplicate_keys.split(pending)
    choices = listing_choices(duplicate_rows, duplicate_keys.among(ledger))
    listing_id = F.when(_is_fetched(), F.col("listing_id"))
    unique_row_exprs = {
        "listing_id": listing_id,
        "n_pending": F.lit(1),
        "n_fetched": _is_fetched().cast("long"),
        "publish": listing_id.isNotNull(),
    }
    return choices.unionByName(
        unique_rows.withColumns(unique_row_exprs).select(*choices.columns)
    )


def build_item_batch(
    selected_pairs: DataFrame,
    item_vectors: DataFrame,
    published: DataFrame | None = None,
) -> DataFrame:
    """Build the batch that publishes ``selected_pairs``, which is read more than once.

    Two items of one user can share a point id across categories. Both are published, but only
    the lowest item id gets the embedding, since point ids are unique in a user's namespace. If
    previously ``published`` pairs are given, their item ids are included in that comparison.
    """
    pairs = selected_pairs.select(*USER_ITEM_KEY, *VECTOR_JOIN_KEY, "listing_id")
    published = pairs.limit(0) if published is None else published
    duplicate_keys = CrowdedKeys(USER_POINT_KEY, 1, pairs, published)
    unique_rows, duplicate_rows = duplicate_keys.split(pairs)
    point_owners = (
        duplicate_keys.among(published)
        .groupBy(*USER_POINT_KEY)
        .agg(F.min("item_id").alias("holder"))
    )
    is_min_item = (
        F.row_number().over(Window.partitionBy(*USER_POINT_KEY).orderBy("item_id")) == 1
    )
    stores_point = is_min_item & (F.col("item_id") <= F.coalesce("holder", "item_id"))
    duplicate_rows = duplicate_rows.join(
        point_owners, list(USER_POINT_KEY), "left"
    ).withColumn("stores_point", stores_point)
    flagged = unique_rows.withColumn("stores_point", F.lit(True)).unionByName(
        duplicate_rows.drop("holder")
    )
    embedding = F.when(F.col("stores_point"), F.col("embedding"))
    return with_stored_vector(flagged, item_vectors).select(
        *USER_ITEM_KEY,
        "point_id",
        "listing_id",
        embedding.alias("embedding"),
        "metadata"
    )


def vector_records(batch: DataFrame) -> DataFrame:
    """Return the batch's rows for the vector table, which has one namespace per user."""
    return batch.filter(F.col("embedding").isNotNull()).select(
        F.col("user_id").alias("namespace"),
        F.col("point_id").alias("id"),
        "embedding",
        "metadata",
    )


def ledger_records(batch: DataFrame) -> DataFrame:
    """Return the batch's rows for the ledger, which prevents later runs from republishing them."""
    return batch.withColumnRenamed("point_id", "id").select(*LEDGER.names)


def serving_records(batch: DataFrame) -> DataFrame:
    """Return the batch's rows for the serving table, which stores items but not queries."""
    return with_ids(batch).select(*SERVING.names)


def record_counts() -> dict[str, Column]:
    """Return aggregate expressions that count a batch's records for each sink."""
    return {
        "user_vectors": F.count("embedding"),
        "ledger": F.count("*"),
        "serving": F.count_if(all_non_empty(*USER_ITEM_KEY)),
    }


def _is_fetched() -> Column:
    return F.col("has_vector") & ~F.col("in_serving")
