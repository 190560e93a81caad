"""Reconcile the sinks against each other and against their sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty, all_non_empty
from tastesync.operators.counts import union_all
from tastesync.operators.joins import flag_members, lookup
from tastesync.sources.schemas import USER_POINT_KEY, VECTOR_KEY


def disagreements(
    user_vectors: DataFrame, ledger: DataFrame, serving: DataFrame
) -> DataFrame:
    """Return the ``(user_id, point_id)`` keys with an unexpected row count in any of the sinks.

    An item should appear exactly once in each sink. A query should appear exactly once in the
    user vectors and the ledger, and never in the serving table.
    """
    sinks = {
        "n_vectors": user_vectors.select(
            *VECTOR_KEY, F.col("metadata.query_id").isNotNull()
        ),
        "n_ledger": ledger.select("user_id", "id", F.col("query_id").isNotNull()),
        "n_serving": serving.select(*USER_POINT_KEY, F.lit(False)),
    }
    entries = union_all(
        df.toDF(*USER_POINT_KEY, "is_query").withColumn("sink", F.lit(name))
        for name, df in sinks.items()
    )
    key_counts = (
        entries.dropna()
        .groupBy(*USER_POINT_KEY)
        .agg(
            F.when(F.bool_or("is_query"), "query").otherwise("item").alias("kind"),
            *(F.count_if(F.col("sink") == name).alias(name) for name in sinks),
        )
    )
    expected_serving = (F.col("kind") == "item").cast("long")
    is_consistent = (F.col("n_vectors") == 1) & (F.col("n_ledger") == 1)
    return key_counts.filter(~is_consistent | (F.col("n_serving") != expected_serving))


def copy_states(
    user_vectors: DataFrame, item_vectors: DataFrame, log: DataFrame
) -> DataFrame:
    """Compare each user's copy of an item vector with the source vectors that share its id.

    ``copy_state`` is ``orphan`` if there is no source vector, ``current`` if one has the same
    embedding, ``stale`` if one matches only on listing, and ``mismatched`` otherwise.
    ``stamp_confirmed`` is true if the logs contain the same user, item and point combination.
    """
    copy_key = (*VECTOR_KEY, "item_id")
    copies = user_vectors.select(
        *VECTOR_KEY, "metadata.item_id", "metadata.listing_id", "embedding"
    ).filter(all_non_empty("item_id"))
    source_vectors = item_vectors.select(
        "id",
        F.col("embedding").alias("source_embedding"),
        null_if_empty("metadata.listing_id").alias("source_listing"),
    )
    copy_state = (
        F.when(F.count("source_embedding") == 0, "orphan")
        .when(F.bool_or(F.col("embedding") == F.col("source_embedding")), "current")
        .when(F.bool_or(F.col("listing_id") == F.col("source_listing")), "stale")
        .otherwise("mismatched")
    )
    states = (
        lookup(copies, source_vectors, ["id"], "left")
        .groupBy(*copy_key)
        .agg(copy_state.alias("copy_state"))
    )
    logged_keys = log.select(*USER_POINT_KEY, "item_id").toDF(*copy_key)
    return flag_members(states, logged_keys, copy_key, "stamp_confirmed")
