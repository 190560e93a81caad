"""Similarity search jobs over a directory of input tables.

``recall`` is the target fraction of true matches to return. It is calibrated on a sample, so the
defaults are a few percentage points above each job's stated minimum. A recall of 1 runs an exact
search.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tastesync.encoders.base import Encoder
from tastesync.encoders.embedding import embed_distinct_texts
from tastesync.encoders.token_table import TokenTableEncoder
from tastesync.functions.text import word_count
from tastesync.retrieval import matches
from tastesync.sources.inputs import Inputs


def similar_items_approx(
    spark: SparkSession, data_dir: str, count: int = 10, recall: float = 0.96
) -> DataFrame:
    """Return each item's most similar items within its category, with at least 90% recall."""
    return matches.similar_items(Inputs(spark, data_dir)["item_vectors"], count, recall)


def relisted_item_pairs_approx(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.97, exact: bool = False
) -> DataFrame:
    """Find garments relisted under a new listing ID, which deduplicating by listing misses."""
    return matches.relisted_pairs(
        Inputs(spark, data_dir)["item_vectors"], min_cosine, exact
    )


def user_item_matches_approx(
    spark: SparkSession, data_dir: str, count: int = 10, recall: float = 0.95
) -> DataFrame:
    """Return the items most similar to each user's collection, with at least 90% recall."""
    inputs = Inputs(spark, data_dir)
    return matches.items_for_users(
        inputs["user_vectors"], inputs["item_vectors"], count, recall
    )


def new_listing_matches(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the exact top matches for each user's collection among the last 24 hours of items."""
    inputs = Inputs(spark, data_dir)
    return matches.new_items_for_users(
        inputs["user_vectors"], inputs["item_vectors"], count, timedelta(hours=24)
    )


def search_item_matches_approx(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    recall: float = 0.95,
    word_threshold: int = 3,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the items most similar to each search text, with at least 90% recall."""
    inputs = Inputs(spark, data_dir)
    searches = inputs["search_queries"].filter(word_count("text") > word_threshold)
    text_embeddings = embed_distinct_texts(
        searches, encoder or TokenTableEncoder(inputs["encoder_weights"])
    )
    return matches.items_for_texts(
        text_embeddings, inputs["item_vectors"], count, recall
    )
