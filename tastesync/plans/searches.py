"""Find the searches in a query log that still need a vector.

``image_column`` identifies the image that a search started from: ``image_url`` in the search log
and ``pin_id`` in the pin log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.operators.joins import KeySet, anti_join
from tastesync.operators.ordered import number_rows
from tastesync.operators.ranking import first_per_key
from tastesync.sources.schemas import USER_QUERY_KEY


def unprocessed_queries(log: DataFrame, ledger: KeySet) -> DataFrame:
    """Return the log rows not in the ledger, with ``id`` moved to the end as ``query_id``."""
    queries = log.withColumn("query_id", F.col("id")).drop("id")
    return anti_join(queries, ledger, USER_QUERY_KEY, hot=True)


def pending_queries(log: DataFrame, ledger: KeySet, image_column: str) -> DataFrame:
    """Return the latest unprocessed query per user, image and text, treating nulls as equal.

    The log's other columns pass through. ``item_id`` is null because queries have no item.
    """
    unprocessed = unprocessed_queries(log, ledger)
    latest = first_per_key(unprocessed, _query_dedup_key(image_column), _newest_first())
    return latest.withColumn("item_id", F.lit(None).cast("string"))


def page_order() -> list[Column]:
    """Return the deterministic sort order used to paginate pending queries."""
    return [F.isnull("user_id"), F.col("user_id"), F.col("query_id")]


def paged_queries(pending: DataFrame, page_size: int) -> DataFrame:
    """Assign each pending query a ``page_no`` and a ``slot``, its position within the page."""
    numbered = number_rows(
        pending.select(*USER_QUERY_KEY, "text"), [], page_order(), "position"
    )
    return numbered.select(
        F.floor(F.col("position") / page_size).alias("page_no"),
        (F.col("position") % page_size).cast("int").alias("slot"),
        *USER_QUERY_KEY,
        "text",
    )


def build_drain_schedule(
    log: DataFrame, ledger: KeySet, image_column: str
) -> DataFrame:
    """Return the 1-based run that would process each unprocessed query while draining the backlog.

    Each run processes the newest remaining query per deduplication key. A query's run number is
    therefore its rank within that key, so a single scan covers any number of runs.
    """
    dedup_key = _query_dedup_key(image_column)
    backlog = unprocessed_queries(log, ledger).select(
        *dedup_key, "created_at", "query_id"
    )
    numbered = number_rows(backlog.distinct(), dedup_key, _newest_first(), "position")
    return numbered.select(
        *USER_QUERY_KEY, (F.col("position") + 1).cast("int").alias("run_no")
    )


def _query_dedup_key(image_column: str) -> list[str]:
    return ["user_id", image_column, "text"]


def _newest_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("query_id").desc()]
