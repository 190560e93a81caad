"""Backtest user vector collections against subsequent interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.vectors import (
    cosine,
    infer_dimension,
    divide_vector,
    dot,
    is_nonzero,
    length,
    vector_sum,
)
from tastesync.insights.profiles import tastes
from tastesync.operators.joins import distinct_keys, lookup, anti_join
from tastesync.plans.datasets import deduplicate_by_point
from tastesync.sources.schemas import USER_POINT_KEY, VECTOR_KEY


def backtest_collections(
    user_vectors: DataFrame, item_vectors: DataFrame, holdout_log: DataFrame
) -> DataFrame:
    """Measure the similarity between each user's taste vector and new points in ``holdout_log``.

    ``cosine`` is the mean similarity over those ``n_points``. ``baseline`` is the expected value if
    each point were sampled at random from its namespace. Mean cosine similarity reduces to one dot
    product with the mean unit vector, which avoids scoring a user against a whole namespace.
    """
    items = item_vectors.filter(is_nonzero("embedding"))
    norm = F.explode(F.array(length("embedding"))).alias("length")
    normalized = items.select("*", norm).withColumn(
        "direction", divide_vector("embedding", "length")
    )
    namespace_totals = normalized.groupBy("namespace").agg(
        vector_sum("direction", infer_dimension(item_vectors)).alias("directions"),
        F.count("*").alias("n_items"),
    )

    existing_keys = user_vectors.select(*VECTOR_KEY).toDF(*USER_POINT_KEY)
    points = anti_join(
        distinct_keys(holdout_log, USER_POINT_KEY), existing_keys, USER_POINT_KEY
    )
    for lookup_df, join_key in (
        (deduplicate_by_point(items), "point_id"),
        (
            tastes(user_vectors).filter(is_nonzero("taste")).select("user_id", "taste"),
            "user_id",
        ),
        (namespace_totals, "namespace"),
    ):
        points = lookup(points, lookup_df, [join_key])
    baseline = dot("taste", "directions") / length("taste") / F.col("n_items")
    return points.groupBy("user_id").agg(
        F.count("*").alias("n_points"),
        F.avg(cosine("taste", "embedding")).alias("cosine"),
        F.avg(baseline).alias("baseline"),
    )
