"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.operators.joins import lookup
from tastesync.scratch import checkpoint


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list.

    Each component is identified by one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the smallest hash among itself and its neighbours. The graph shrinks
    by a constant factor per iteration regardless of its diameter. High-degree nodes only go through
    aggregations and lookup joins, so their neighbours are never collected.
    """
    edges_df = checkpoint(_normalize_edges(edge_list_df.toDF("left", "right")))
    merge_history: list[DataFrame] = []
    while not (merge_history and edges_df.isEmpty()):
        merges_df = checkpoint(_merge_targets(edges_df, seed=len(merge_history)))
        for endpoint in ("left", "right"):
            edges_df = lookup(edges_df, merges_df.toDF(endpoint, "merged"), [endpoint])
            edges_df = edges_df.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges_df = checkpoint(
            _normalize_edges(edges_df.filter(F.col("left") != F.col("right")))
        )
        merge_history.append(merges_df)

    components_df = merge_history.pop()
    for merges_df in reversed(merge_history):
        joined_df = lookup(
            merges_df, components_df.toDF("component", "final"), ["component"], "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("left", "right")
    return edges_df.select(
        F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
    ).distinct()


def _merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("left", "right")
    )
    candidates_df = edges_df.select(
        F.least(*hashed_endpoints).alias("lesser"),
        F.explode(F.array("left", "right")).alias("node"),
    )
    return candidates_df.groupBy("node").agg(F.min("lesser")["node"].alias("component"))
