"""Clickstream sequence analysis. Skewed users, such as shared accounts, are scanned in ranges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.operators.ordered import previous_values
from tastesync.operators.ranking import top_n_per_key
from tastesync.plans.interactions import with_ids
from tastesync.sources.schemas import USER_ITEM_KEY


def attribute_clicks(
    searches: DataFrame, click_out: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Attribute each click to the user's latest search, if it was at most ``max_gap`` earlier.

    Returns one row per search with its click count, distinct item count and first clicked item.
    """
    search_events = (
        searches.filter(all_non_empty("user_id") & F.col("created_at").isNotNull())
        .select("user_id", "created_at", F.col("id").alias("query_id"))
        .distinct()
    )
    events = search_events.unionByName(
        _distinct_clicks(click_out), allowMissingColumns=True
    )
    # On timestamp ties, searches sort before clicks and the highest query id is the latest search.
    order = ["created_at", F.asc_nulls_last("query_id"), "item_id"]
    search = F.when(F.col("query_id").isNotNull(), F.struct("query_id", "created_at"))
    with_last_search = previous_values(events, ["user_id"], order, search=search)

    is_within_gap = F.col("created_at") - F.col("search.created_at") <= F.lit(max_gap)
    attributed_query_id = F.coalesce(
        "query_id", F.when(is_within_gap, F.col("search.query_id"))
    )
    click = F.when(F.col("item_id").isNotNull(), F.struct("created_at", "item_id"))
    return (
        with_last_search.withColumn("query_id", attributed_query_id)
        .filter(F.col("query_id").isNotNull())
        .groupBy("user_id", "query_id")
        .agg(
            F.count("item_id").alias("n_clicks"),
            F.count_distinct("item_id").alias("n_items"),
            F.min(click)["item_id"].alias("first_item_id"),
        )
    )


def next_items(click_out: DataFrame, max_gap: timedelta, count: int) -> DataFrame:
    """Return, per item, the ``count`` other items that most users click next within ``max_gap``."""
    with_previous_click = previous_values(
        _distinct_clicks(click_out),
        ["user_id"],
        ["created_at", "item_id"],
        before=F.struct("item_id", "created_at"),
    )
    is_within_gap = F.col("created_at") - F.col("before.created_at") <= F.lit(max_gap)
    transitions = (
        with_previous_click.filter(
            is_within_gap & (F.col("item_id") != F.col("before.item_id"))
        )
        .select("user_id", "before.item_id", F.col("item_id").alias("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_transitions"),
        )
    )
    order = [F.desc("n_users"), F.desc("n_transitions"), "next_item_id"]
    return top_n_per_key(transitions, ["item_id"], order, count, "next_rank").select(
        "item_id", "next_rank", "next_item_id", "n_users", "n_transitions"
    )


def _distinct_clicks(click_out: DataFrame) -> DataFrame:
    return with_ids(click_out).select(*USER_ITEM_KEY, "created_at").dropna().distinct()
