"""User profiles: taste vectors, category affinity and weekly drift."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.functions.time import timestamp_ntz_lit, seconds_between, week_start
from tastesync.functions.vectors import (
    cosine,
    infer_dimension,
    divide_vector,
    length,
    vector_sum,
)
from tastesync.operators.joins import lookup
from tastesync.operators.ranking import first_per_key
from tastesync.plans.datasets import point_embeddings
from tastesync.sources.schemas import USER_ITEM_KEY


def tastes(user_vectors: DataFrame) -> DataFrame:
    """Compute each user's mean vector, vector counts and ``coherence``.

    Coherence is the norm of the mean divided by the mean norm: 1 if all vectors have the same
    direction, near 0 if they cancel out, and null if all are zero.
    """
    totals = user_vectors.groupBy(F.col("namespace").alias("user_id")).agg(
        F.count("*").alias("n_vectors"),
        F.count("metadata.query_id").alias("n_query_vectors"),
        vector_sum("embedding", infer_dimension(user_vectors)).alias("total"),
        F.sum(length("embedding")).alias("total_length"),
    )
    # Cap the ratio at 1 to guard against floating-point error.
    coherence = F.try_divide(
        F.least(length("total"), F.col("total_length")), "total_length"
    )
    return totals.select(
        "user_id",
        "n_vectors",
        "n_query_vectors",
        divide_vector("total", "n_vectors").alias("taste"),
        coherence.alias("coherence"),
    )


def category_affinity(
    log: DataFrame, catalog: DataFrame, as_of: datetime, half_life: timedelta
) -> DataFrame:
    """Score each user's categories, counting each item once and decaying it by ``half_life``."""
    categories = first_per_key(
        catalog.filter(all_non_empty("category_type")),
        ["id"],
        [F.desc_nulls_last("created_at"), "category_type"],
    ).select(F.col("id").alias("item_id"), "category_type")
    pairs = (
        log.filter(
            all_non_empty("user_id") & (F.col("created_at") < timestamp_ntz_lit(as_of))
        )
        .groupBy(*USER_ITEM_KEY)
        .agg(F.max("created_at").alias("last_seen"))
    )
    age_seconds = seconds_between("last_seen", timestamp_ntz_lit(as_of)).cast("double")
    weight = F.pow(0.5, age_seconds / half_life.total_seconds())
    scores = (
        lookup(pairs, categories, ["item_id"])
        .groupBy("user_id", "category_type")
        .agg(F.count("*").alias("n_items"), F.sum(weight).alias("score"))
    )
    # Each user has one row per category here, so very active users do not skew the window.
    total_score = F.sum("score").over(Window.partitionBy("user_id"))
    return scores.withColumn("share", F.try_divide("score", total_score))


def weekly_drift(log: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each user's taste between consecutive active weeks."""
    weekly_points = (
        log.filter(all_non_empty("user_id"))
        .select("user_id", week_start("created_at").alias("week_start"), "point_id")
        .dropna()
        .distinct()
    )
    weekly_totals = (
        lookup(weekly_points, point_embeddings(item_vectors), ["point_id"])
        .groupBy("user_id", "week_start")
        .agg(
            F.count("*").alias("n_points"),
            vector_sum("embedding", infer_dimension(item_vectors)).alias("total"),
        )
    )
    # Each user has one row per week here. Cosine is scale-invariant, so sums can replace means.
    window = Window.partitionBy("user_id").orderBy("week_start")
    with_previous_week = weekly_totals.withColumns(
        {
            "previous_week": F.lag("week_start").over(window),
            "before": F.lag("total").over(window),
        }
    )
    return with_previous_week.withColumn("cosine", cosine("total", "before")).drop(
        "total", "before"
    )
