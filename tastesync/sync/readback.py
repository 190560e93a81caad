"""Read published batches back from folder sinks, omitting rows that are missing from any sink.

Only the folders written by those batches are read, so the cost does not grow with sink size.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastesync.operators.crowding import CrowdedKeys
from tastesync.sources.schemas import SERVING, USER_POINT_KEY
from tastesync.sync.sinks import Sinks

# Skew threshold: the rows of a point with more users than this are spread across tasks.
MOST_USERS_TOGETHER = 10_000


def published_queries(sinks: Sinks, labels: Collection[str]) -> DataFrame:
    """Return the ledger rows published under ``labels``, joined with their vectors."""
    ledger = sinks.ledger.written(labels).withColumnRenamed("id", "point_id")
    vectors = sinks.user_vectors.written(labels).toDF(
        *USER_POINT_KEY, "embedding", "metadata"
    )
    return ledger.join(vectors, list(USER_POINT_KEY))


def published_items(sinks: Sinks, labels: Collection[str]) -> DataFrame:
    """Like ``published_queries``, but for pairs, which must also be in the serving table.

    The three sinks are combined in a single shuffle on point ID. This keeps the per-user copies of
    an embedding adjacent, as they were written, so they compress to little more than one copy.
    """
    ledger = sinks.ledger.written(labels).withColumnRenamed("id", "point_id")
    vectors = sinks.user_vectors.written(labels).toDF(
        *USER_POINT_KEY, "embedding", "metadata"
    )
    serving = sinks.serving.written(labels).withColumnRenamed("item_id", "served")
    combined = (
        ledger.unionByName(vectors, True)
        .unionByName(serving, True)
        .dropna(subset=USER_POINT_KEY)
    )
    combined = CrowdedKeys(["point_id"], MOST_USERS_TOGETHER, ledger).flag(
        combined, "is_popular"
    )
    partition_key = F.hash("point_id", F.when(F.col("is_popular"), F.col("user_id")))

    user_point_window = Window.partitionBy("place", "point_id", "user_id")
    # Wrap in a struct: collect_list drops nulls, and the list must stay aligned with the embeddings.
    wrapped_metadata = F.when(F.col("embedding").isNotNull(), F.struct("metadata"))
    matched = (
        combined.withColumn("place", partition_key)
        .repartition("place")
        .select(
            *ledger.columns,
            F.collect_list("served").over(user_point_window).alias("served"),
            F.collect_list("embedding").over(user_point_window).alias("embeddings"),
            F.collect_list(wrapped_metadata).over(user_point_window).alias("described"),
        )
        .filter(F.array_contains("served", F.col("item_id")))
        .select("*", F.posexplode("embeddings").alias("n", "embedding"))
    )
    ledger_only_columns = (name for name in ledger.columns if name not in SERVING.names)
    metadata = F.get("described", "n")["metadata"].alias("metadata")
    return matched.select(*SERVING.names, *ledger_only_columns, "embedding", metadata)
