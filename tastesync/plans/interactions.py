"""Find the user-item pairs in the click and save logs that still need a vector."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import pack_id, all_non_empty, unpack_id
from tastesync.operators.joins import (
    BucketedKeys,
    KeySet,
    flag_members,
    lookup,
    repartition_like,
    anti_join,
)
from tastesync.operators.ordered import chunks
from tastesync.scratch import materialize
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY

# Log table names, also used as interaction_type values, so a click sorts before a save.
CLICK = "click_out"
SAVE = "saved"

PENDING_COLUMNS = (*USER_ITEM_KEY, "point_id", "interaction_type", "category_type")


class FilteredLog(NamedTuple):
    """The logs' unprocessed ``pairs``, and the rows missing a user or item id (``unnamed``)."""

    pairs: DataFrame
    unnamed: DataFrame


def union_interaction_logs(click_out: DataFrame, saved: DataFrame) -> DataFrame:
    """Union the two logs, batch or streaming, and tag each row with its ``interaction_type``."""
    return click_out.withColumn("interaction_type", F.lit(CLICK)).unionByName(
        saved.withColumn("interaction_type", F.lit(SAVE)), allowMissingColumns=True
    )


def read_interaction_log(inputs: Inputs) -> DataFrame:
    return union_interaction_logs(inputs[CLICK], inputs[SAVE])


def with_ids(df: DataFrame) -> DataFrame:
    """Keep rows where both ``user_id`` and ``item_id`` are non-empty."""
    return df.filter(all_non_empty(*USER_ITEM_KEY))


def filter_has_point(log: DataFrame) -> DataFrame:
    """Keep rows for which the app logged the ``point_id`` of the item's vector."""
    return log.filter(F.col("point_id").isNotNull())


def distinct_interactions(log: DataFrame) -> DataFrame:
    """Return each log's distinct ``(user_id, item_id, point_id)`` rows that have a point id."""
    return (
        filter_has_point(log)
        .select(*USER_ITEM_KEY, "point_id", "interaction_type")
        .distinct()
    )


def deduplicate_pairs(log: DataFrame) -> DataFrame:
    """Return the preferred interaction for each user-item pair.

    Clicks take precedence over saves, and ties go to the lowest point id. The interaction type
    and point id are both null if none of the pair's rows has a point id.
    """
    return (
        log.groupBy(*USER_ITEM_KEY)
        .agg(_preferred_interaction())
        .select(*USER_ITEM_KEY, "choice.*")
    )


def filter_unprocessed_log(
    log: DataFrame, ledger: KeySet, serving: KeySet | None = None
) -> FilteredLog:
    """Scan the logs once and materialize only the rows that are not in the ledger.

    The pairs are those of ``deduplicate_pairs`` that have a point id. A hash aggregate removes
    duplicates, so the raw rows are never sorted. If ``serving`` is given, the ``in_serving`` flag
    is added while the pairs are partitioned for the ledger join, which avoids a shuffle. Ids are
    packed for the shuffle, except for joins to bucketed tables, which are bucketed by string id.
    """
    has_ids = all_non_empty(*USER_ITEM_KEY)
    # A row missing an id keeps all its columns and gets a surrogate key that no ledger row matches.
    surrogate_key = F.monotonically_increasing_id().cast("string")
    keyed = log.filter(~has_ids | F.col("point_id").isNotNull()).select(
        F.when(has_ids, pack_id("user_id")).alias("user_id"),
        F.when(has_ids, F.col("item_id")).otherwise(surrogate_key).alias("item_id"),
        pack_id("point_id").alias("point_id"),
        "interaction_type",
        F.when(~has_ids, F.struct("*")).alias("row"),
    )
    clicked = F.bool_or(F.col("interaction_type") == CLICK).alias("clicked")
    per_point = keyed.groupBy(*USER_ITEM_KEY, "point_id", "row").agg(clicked)
    user_id = unpack_id("user_id")
    if isinstance(ledger, BucketedKeys) or isinstance(serving, BucketedKeys):
        per_point = per_point.withColumn("user_id", user_id)
        user_id = F.col("user_id")
    else:
        ledger, serving = _packed_pairs(ledger), _packed_pairs(serving)
    candidate_exprs = {
        "point_id": unpack_id("point_id"),
        "interaction_type": F.when(F.col("clicked"), CLICK).otherwise(SAVE),
    }
    by_pair = (
        repartition_like(per_point, ledger, USER_ITEM_KEY)
        .withColumns(candidate_exprs)
        .groupBy(*USER_ITEM_KEY)
    )
    deduplicated = by_pair.agg(_preferred_interaction(), F.first("row").alias("row"))
    # The pairs are already partitioned to match the buckets, so skip repartitioning them again.
    ledger, serving = (
        key_set.keys if isinstance(key_set, BucketedKeys) else key_set
        for key_set in (ledger, serving)
    )
    unprocessed = anti_join(deduplicated, ledger, USER_ITEM_KEY)
    flag_columns = []
    if serving is not None:
        unprocessed = flag_members(unprocessed, serving, USER_ITEM_KEY, "in_serving")
        flag_columns = ["in_serving"]
    unprocessed = materialize(unprocessed.withColumn("user_id", user_id))
    return FilteredLog(
        pairs=unprocessed.filter(F.col("user_id").isNotNull()).select(
            *USER_ITEM_KEY, "choice.*", *flag_columns
        ),
        unnamed=unprocessed.filter(F.col("user_id").isNull()).select("row.*"),
    )


def item_categories(catalog: DataFrame) -> DataFrame:
    """Return one row per ``item_id``; an item scraped twice gets the category that sorts first."""
    return catalog.groupBy(F.col("id").alias("item_id")).agg(
        F.min("category_type").alias("category_type")
    )


def pending_pairs(log: DataFrame, catalog: DataFrame, *done: KeySet) -> DataFrame:
    """Return one row per pair that has a catalog item and is in none of the ``done`` tables.

    The logs are deduplicated by pair first. The anti joins then reuse that partitioning, and
    only the remaining rows are joined to the catalog.
    """
    pairs = deduplicate_pairs(filter_has_point(log))
    for table in done:
        pairs = anti_join(pairs, table, USER_ITEM_KEY)
    return lookup(pairs, item_categories(catalog), ["item_id"]).select(*PENDING_COLUMNS)


def user_bundles(pending: DataFrame, size: int) -> DataFrame:
    """Group each user's pairs, in item order, into bundles of ``size`` to bound the row size."""
    entry = F.struct("item_id", "point_id", "interaction_type", "category_type")
    return chunks(pending, ["user_id"], ["item_id"], entry, size).select(
        "user_id",
        F.col("chunk_no").alias("bundle_no"),
        F.size("entries").alias("n_items"),
        "entries",
    )


def lookup_requests(pending: DataFrame, size: int) -> DataFrame:
    """Batch the sorted point ids to fetch per user and category into requests of ``size``."""
    group_key = ["user_id", "category_type"]
    return chunks(pending, group_key, ["point_id", "item_id"], "point_id", size).toDF(
        "user_id", "namespace", "request_no", "point_ids"
    )


def wanted_vector_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every ``(namespace, id)`` key under which an interaction's vector could be stored."""
    points = filter_has_point(log).select("item_id", "point_id").distinct()
    categories = (
        catalog.select(F.col("id").alias("item_id"), "category_type")
        .dropna()
        .distinct()
    )
    return vector_keys(lookup(points, categories, ["item_id"]))


def pending_vector_keys(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like ``vector_keys``, for pairs with no category yet. User ids are not shuffled."""
    points = pairs.select("item_id", "point_id").distinct()
    return vector_keys(lookup(points, item_categories(catalog), ["item_id"]))


def vector_keys(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``(namespace, id)`` keys referenced by categorized pairs."""
    return (
        pairs.select("category_type", "point_id")
        .toDF("namespace", "id")
        .dropna()
        .distinct()
    )


def _packed_pairs(table: DataFrame | None) -> DataFrame | None:
    if table is None:
        return None
    # Make the key non-nullable, or the join's null check would pack every id a second time.
    packed_user_id = F.coalesce(pack_id("user_id"), F.lit(b""))
    return with_ids(table).select(packed_user_id.alias("user_id"), "item_id")


def _preferred_interaction() -> Column:
    candidate = F.when(
        F.col("point_id").isNotNull(), F.struct("interaction_type", "point_id")
    )
    return F.min(candidate).alias("choice")
