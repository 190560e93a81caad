"""Graph algorithms over the interaction graph of users, items, points and listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.functions.vectors import infer_dimension, divide_vector, vector_sum
from tastesync.operators.components import connected_components
from tastesync.operators.counts import union_all
from tastesync.operators.joins import distinct_keys, lookup, anti_join
from tastesync.plans.datasets import point_embeddings
from tastesync.plans.interactions import with_ids
from tastesync.scratch import checkpoint, materialize
from tastesync.sources.schemas import USER_ITEM_KEY, USER_POINT_KEY


def identity_groups(
    log: DataFrame, catalog: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Group items into connected components based on shared points and listings.

    Returns each item with its ``group_id`` (the group's smallest item id) and the group size.
    """
    edges = union_all(
        [
            _links(log, item="item_id", point="point_id"),
            _links(catalog, item="id", listing="listing_id"),
            _links(item_vectors, point="id", listing="metadata.listing_id"),
        ]
    )
    items = (
        log.select("item_id")
        .union(catalog.select("id"))
        .filter(all_non_empty("item_id"))
        .distinct()
    )
    members = checkpoint(
        items.withColumn("node", _node_id("item", "item_id"))
        .join(connected_components(edges), "node", "left")
        .select("item_id", F.coalesce("component", "node").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("item_id").alias("group_id"), F.count("*").alias("n_items")
    )
    return lookup(members, groups, ["component"]).drop("component")


def item_page_rank(log: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each item's unnormalized PageRank on the undirected user-item graph.

    All nodes start at 1. The graph is bipartite, so the final item scores only require updating
    one side per iteration, which halves the number of joins.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(distinct_keys(with_ids(log), USER_ITEM_KEY))
    src, dst = ("item_id", "user_id") if iterations % 2 == 0 else ("user_id", "item_id")
    degree = F.count("*").alias("degree")
    scores = edges.groupBy(src).agg(degree, F.lit(1.0).alias("score"))
    for _ in range(iterations):
        contributions = scores.select(
            src, (F.col("score") / F.col("degree")).alias("share")
        )
        score = (1 - damping) + damping * F.sum("share")
        scores = (
            lookup(edges, contributions, [src])
            .groupBy(dst)
            .agg(degree, score.alias("score"))
        )
        src, dst = dst, src
    return scores.withColumnRenamed("degree", "n_users")


def estimate_missing_points(
    log: DataFrame, item_vectors: DataFrame, iterations: int
) -> DataFrame:
    """Impute missing point embeddings by propagating vectors over the user-point graph.

    Each iteration sets every user to the mean of their points, then every missing point to the
    mean of its users, ignoring neighbors that have no value yet. Stored vectors never change, so
    they are summed per user once and the iterations only process edges to missing points.
    """
    if iterations < 1:
        raise ValueError("an estimate needs at least one iteration")
    dimension = infer_dimension(item_vectors)

    def sum_by_key(df: DataFrame, key: str) -> DataFrame:
        sums = vector_sum("embedding", dimension).alias("embedding"), F.sum("n").alias(
            "n"
        )
        return df.groupBy(key).agg(*sums)

    def mean_by_key(df: DataFrame, key: str) -> DataFrame:
        mean_columns = {"embedding": divide_vector("embedding", "n"), "n": F.lit(1)}
        return sum_by_key(df, key).withColumns(mean_columns)

    edges = distinct_keys(log.filter(all_non_empty(*USER_POINT_KEY)), USER_POINT_KEY)
    known_points = item_vectors.select(F.col("id").alias("point_id"))
    unmatched_edges = materialize(
        anti_join(edges, known_points, ["point_id"], hot=True)
    )
    affected_user_edges = lookup(
        edges, distinct_keys(unmatched_edges, ["user_id"]), ["user_id"]
    )
    stored_vectors = lookup(
        affected_user_edges, point_embeddings(item_vectors), ["point_id"]
    )
    stored_sums = materialize(
        sum_by_key(stored_vectors.withColumn("n", F.lit(1)), "user_id")
    )

    contributions = stored_sums
    for _ in range(iterations):
        points = mean_by_key(
            lookup(unmatched_edges, mean_by_key(contributions, "user_id"), ["user_id"]),
            "point_id",
        )
        contributions = stored_sums.unionByName(
            lookup(unmatched_edges, points, ["point_id"]).drop("point_id")
        )

    user_counts = unmatched_edges.groupBy("point_id").agg(F.count("*").alias("n_users"))
    estimates = points.select("point_id", F.col("embedding").alias("estimate"))
    return user_counts.join(estimates, "point_id", "left")


def _links(df: DataFrame, **endpoints: str) -> DataFrame:
    nodes = (_node_id(node_type, column) for node_type, column in endpoints.items())
    return (
        df.filter(all_non_empty(*endpoints.values()))
        .select(*nodes)
        .toDF("left", "right")
    )


def _node_id(node_type: str, column: str) -> Column:
    return F.concat(F.lit(f"{node_type[0]}:"), column)
