"""Match items to other items, users and search texts by vector similarity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty, all_non_empty
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.functions.vectors import is_nonzero
from tastesync.insights.profiles import tastes
from tastesync.retrieval.copies import (
    thinned_for_exclusions,
    prune_duplicates_for_single_skip,
)
from tastesync.retrieval.search import approximate_matches, exact_matches, similar_pairs


def similar_items(item_vectors: DataFrame, count: int, recall: float) -> DataFrame:
    """For every item vector, about the most similar ones of its namespace and another listing."""
    listing_tag = F.concat(F.lit("listing:"), null_if_empty("metadata.listing_id"))
    items = _namespace_scoped_items(
        item_vectors, F.coalesce(listing_tag, F.concat(F.lit("point:"), "id"))
    )
    queries = items.select("scope", "item", "vector", F.array("tag"))
    queries = queries.toDF("scope", "query", "vector", "skip")
    matches = approximate_matches(
        queries, prune_duplicates_for_single_skip(items, count), count, recall
    )
    return matches.select("scope", "query", "match_rank", "item", "cosine").toDF(
        "namespace", "id", "match_rank", "match_id", "cosine"
    )


def relisted_pairs(
    item_vectors: DataFrame, min_cosine: float, exact: bool = False
) -> DataFrame:
    """Return pairs of near-duplicate vectors from different listings in the same namespace."""
    listed_items = item_vectors.filter(all_non_empty("metadata.listing_id"))
    pairs = similar_pairs(
        _namespace_scoped_items(listed_items, F.col("metadata.listing_id")),
        min_cosine,
        exact,
    )
    return pairs.toDF("namespace", "id_a", "id_b", "cosine")


def items_for_users(
    user_vectors: DataFrame, item_vectors: DataFrame, count: int, recall: float
) -> DataFrame:
    """Return the approximate nearest items to each user's taste vector.

    Items already in the user's collection are excluded.
    """
    queries = global_queries(tastes(user_vectors), "user_id", "taste")
    collection_items = _held(user_vectors)
    items = thinned_for_exclusions(
        _global_index_items(item_vectors), count, collection_items
    )
    return _matches(
        approximate_matches(queries, items, count, recall, collection_items), "user_id"
    )


def new_items_for_users(
    user_vectors: DataFrame, item_vectors: DataFrame, count: int, max_age: timedelta
) -> DataFrame:
    """Run an exact version of ``items_for_users`` over recently indexed items.

    Only vectors at most ``max_age`` older than the latest one are searched.
    """
    indexed_at = F.col("metadata.created_at")
    max_indexed_at = item_vectors.agg(F.max(indexed_at)).first()[0]
    recent_items = item_vectors.filter(
        indexed_at >= timestamp_ntz_lit(max_indexed_at - max_age)
        if max_indexed_at
        else F.lit(False)
    )
    queries = global_queries(tastes(user_vectors), "user_id", "taste")
    items = _global_index_items(recent_items)
    return _matches(
        exact_matches(queries, items, count, _held(user_vectors)), "user_id"
    )


def items_for_texts(
    texts: DataFrame, item_vectors: DataFrame, count: int, recall: float
) -> DataFrame:
    """Return the approximate nearest items for each ``(text, embedding)`` row."""
    queries = global_queries(texts, "text", "embedding")
    items = prune_duplicates_for_single_skip(_global_index_items(item_vectors), count)
    return _matches(approximate_matches(queries, items, count, recall), "text")


def global_queries(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Convert rows with a non-zero vector to queries against the output of ``global_items``."""
    return df.filter(is_nonzero(vector_col)).select(
        F.lit("").alias("scope"),
        F.col(key_col).alias("query"),
        F.col(vector_col).alias("vector"),
        F.array().cast("array<string>").alias("skip"),
    )


def global_items(
    df: DataFrame, key_col: Column, vector_col: str, tag_col: str
) -> DataFrame:
    """Convert rows with a non-zero vector to items in a single global scope."""
    items = df.filter(is_nonzero(vector_col)).select(
        F.lit(""), key_col, vector_col, tag_col
    )
    return items.toDF("scope", "item", "vector", "tag")


def _global_index_items(item_vectors: DataFrame) -> DataFrame:
    key_col = F.struct("namespace", F.col("id").alias("point_id"))
    return global_items(item_vectors, key_col, "embedding", "id")


def _namespace_scoped_items(item_vectors: DataFrame, tag_col: Column) -> DataFrame:
    items = item_vectors.filter(is_nonzero("embedding")).select(
        "namespace", "id", "embedding", tag_col
    )
    return items.toDF("scope", "item", "vector", "tag")


def _held(user_vectors: DataFrame) -> DataFrame:
    return user_vectors.select("namespace", "id").toDF("query", "tag")


def _matches(matches: DataFrame, key_col: str) -> DataFrame:
    return matches.select(
        F.col("query").alias(key_col), "match_rank", "item.*", "cosine"
    )
