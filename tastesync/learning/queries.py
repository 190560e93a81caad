"""Machine learning jobs that read from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.learning import styles
from tastesync.learning.propensity import save_probabilities
from tastesync.learning.ranking import DEFAULT_RECALL, rank_unseen_items
from tastesync.learning.reduction import Projection
from tastesync.operators.joins import distinct_keys
from tastesync.plans.interactions import read_interaction_log, with_ids
from tastesync.scratch import keep
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY

LOG_CUTOFF = datetime(2025, 2, 8)


def item_style_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_styles: int = 32
) -> DataFrame:
    """Cluster item vectors into styles across categories and write the cluster centroids."""
    assignments = styles.assign_styles(
        Inputs(spark, data_dir)["item_vectors"], n_styles
    )
    centroids = keep(styles.style_means(assignments), out_dir, "style_means")
    return styles.distances_to_means(assignments, centroids)


def category_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Train on labeled vectors indexed before ``cutoff`` and predict categories for the rest."""
    vectors = Inputs(spark, data_dir)["item_vectors"]
    is_before_cutoff = F.coalesce(
        F.col("metadata.created_at") < timestamp_ntz_lit(cutoff), F.lit(False)
    )
    is_training = all_non_empty("namespace") & is_before_cutoff
    return styles.predict_namespaces(
        vectors.filter(is_training), vectors.filter(~is_training)
    )


def embedding_reduction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 16
) -> DataFrame:
    """Fit and write a PCA projection, and return reduced embeddings with reconstruction errors."""
    vectors = Inputs(spark, data_dir)["item_vectors"]
    projection = Projection.fit(vectors, size)
    keep(projection.as_table(spark), out_dir, "projection")
    return projection.apply(vectors)


def save_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = LOG_CUTOFF
) -> DataFrame:
    """Predict the save probability of each user-item pair first clicked since ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    return save_probabilities(
        inputs["click_out"], inputs["saved"], inputs["item_catalog"], cutoff
    )


def collaborative_item_ranking(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LOG_CUTOFF,
    count: int = 10,
    recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Train on clicks and saves before ``cutoff`` and rank unseen items for each user."""
    interactions = with_ids(read_interaction_log(Inputs(spark, data_dir))).filter(
        F.col("created_at") < timestamp_ntz_lit(cutoff)
    )
    return rank_unseen_items(
        distinct_keys(interactions, USER_ITEM_KEY), count, recall=recall
    )
