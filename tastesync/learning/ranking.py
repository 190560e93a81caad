"""Rank unseen items for each user with collaborative filtering on the interaction logs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.vectors import length
from tastesync.learning.factors import factorize
from tastesync.retrieval.matches import global_items, global_queries
from tastesync.retrieval.search import approximate_matches
from tastesync.scratch import materialize

DEFAULT_RECALL = 0.95

# Weight of item popularity in the score. Small enough to act only as a tiebreaker when the latent
# factors carry no signal.
POPULARITY_WEIGHT = 1e-8

_RANKING_COLUMNS = ("user_id", "item_rank", "item_id", "score")


def rank_unseen_items(
    interactions: DataFrame, count: int, seed: int = 0, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return the top ``count`` unseen items per user, given distinct ``(user_id, item_id)`` pairs.

    Scores come from implicit-feedback ALS. Approximate nearest neighbor search avoids scoring
    every user against every item. It targets the given ``recall`` and is exact when that is 1.
    """
    interactions = materialize(interactions)
    if interactions.isEmpty():
        return interactions.select("user_id", F.lit(1), "item_id", F.lit(0.0)).toDF(
            *_RANKING_COLUMNS
        )
    users, items = _add_popularity_factor(*factorize(interactions, seed=seed))

    # Add a dimension that equalizes item norms, so cosine similarity ranks like the dot product.
    max_norm = items.agg(F.max(length("factors"))).first()[0]
    padding = F.sqrt(F.greatest(max_norm**2 - length("factors") ** 2, F.lit(0.0)))
    padded_items = items.withColumn("factors", F.array_append("factors", padding))
    padded_users = users.withColumn("factors", F.array_append("factors", 0.0))
    matches = approximate_matches(
        global_queries(padded_users, "user_id", "factors"),
        global_items(padded_items, F.col("item_id"), "factors", "item_id"),
        count,
        recall,
        excluded=interactions.select("user_id", "item_id").toDF("query", "tag"),
    )
    return matches.select("query", "match_rank", "item", "cosine").toDF(
        *_RANKING_COLUMNS
    )


def _add_popularity_factor(
    users: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append a factor that adds the item's weighted popularity to the user-item dot product."""
    sqrt_weight = math.sqrt(POPULARITY_WEIGHT)
    return (
        users.withColumn("factors", F.array_append("factors", sqrt_weight)),
        items.withColumn(
            "factors", F.array_append("factors", sqrt_weight * F.log1p("n_pairs"))
        ),
    )
