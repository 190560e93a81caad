"""Profile, clickstream, graph and traffic queries over a directory of input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.time import timestamp_ntz_lit
from tastesync.insights import graph, journeys, profiles, sketches
from tastesync.insights.backtest import backtest_collections
from tastesync.insights.representatives import representative_vectors
from tastesync.operators.bloom import build_bloom_filter, flag_maybe_present
from tastesync.operators.joins import distinct_keys
from tastesync.plans.interactions import read_interaction_log, with_ids
from tastesync.scratch import keep
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY

ATTRIBUTION_WINDOW = timedelta(minutes=30)


def user_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean vector, size and coherence of each user's collection."""
    return profiles.tastes(Inputs(spark, data_dir)["user_vectors"])


def collection_backtest(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 1, 21)
) -> DataFrame:
    """Backtest each collection on clicks and saves from ``since`` on, against a random baseline."""
    inputs = Inputs(spark, data_dir)
    holdout_log = read_interaction_log(inputs).filter(
        F.col("received_at") >= timestamp_ntz_lit(since)
    )
    return backtest_collections(
        inputs["user_vectors"], inputs["item_vectors"], holdout_log
    )


def user_category_affinity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 1),
    half_life_days: float = 14.0,
) -> DataFrame:
    """Compute each user's time-decayed affinity for each category from clicks and saves."""
    inputs = Inputs(spark, data_dir)
    half_life = timedelta(days=half_life_days)
    return profiles.category_affinity(
        read_interaction_log(inputs), inputs["item_catalog"], as_of, half_life
    )


def user_taste_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the week-to-week drift of each user's taste in embedding space."""
    inputs = Inputs(spark, data_dir)
    return profiles.weekly_drift(read_interaction_log(inputs), inputs["item_vectors"])


def user_representative_vectors(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Select up to ``k`` diverse vectors per collection to represent the user's interests."""
    return representative_vectors(Inputs(spark, data_dir)["user_vectors"], k)


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search with the clicks attributed to it within a 30-minute window."""
    inputs = Inputs(spark, data_dir)
    return journeys.attribute_clicks(
        inputs["search_queries"], inputs["click_out"], ATTRIBUTION_WINDOW
    )


def next_item_transitions(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return, for each item, the items that users most often click next."""
    return journeys.next_items(
        Inputs(spark, data_dir)["click_out"], ATTRIBUTION_WINDOW, count
    )


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item ids for the same garment, linked transitively by shared points and listings."""
    inputs = Inputs(spark, data_dir)
    return graph.identity_groups(
        read_interaction_log(inputs), inputs["item_catalog"], inputs["item_vectors"]
    )


def item_graph_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Score items by PageRank on the user-item graph, as a fallback for users without vectors."""
    return graph.item_page_rank(
        read_interaction_log(Inputs(spark, data_dir)), iterations
    )


def missing_vector_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 3
) -> DataFrame:
    """Impute embeddings for points without a vector from their users' other interactions."""
    inputs = Inputs(spark, data_dir)
    return graph.estimate_missing_points(
        read_interaction_log(inputs), inputs["item_vectors"], iterations
    )


def seen_filter_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of processed user-item pairs and test each logged pair against it."""
    inputs = Inputs(spark, data_dir)
    seen = with_ids(
        inputs["ledger"]
        .select(*USER_ITEM_KEY)
        .union(inputs["serving"].select(*USER_ITEM_KEY))
    )
    bloom = keep(build_bloom_filter(seen), out_dir, "seen_filter")
    return flag_maybe_present(
        distinct_keys(with_ids(read_interaction_log(inputs)), USER_ITEM_KEY),
        USER_ITEM_KEY,
        bloom,
        "maybe_seen",
    )


def category_reach_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches per category and estimate weekly reach, including totals."""
    inputs = Inputs(spark, data_dir)
    daily_sketches = sketches.daily_user_sketches(
        read_interaction_log(inputs), inputs["item_catalog"]
    )
    return sketches.estimate_weekly_reach(keep(daily_sketches, out_dir, "daily_reach"))


def heavy_keys_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find the heavy-hitter users, items and points in the interaction logs.

    The default threshold returns every key with at least 0.5% of the rows and none below 0.4%.
    """
    return sketches.heavy_values(
        read_interaction_log(Inputs(spark, data_dir)),
        [*USER_ITEM_KEY, "point_id"],
        min_share,
    )
