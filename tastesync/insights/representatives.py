"""Select diverse representative vectors per user by farthest-first traversal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastesync.functions.vectors import distance
from tastesync.operators.counts import union_all
from tastesync.operators.crowding import CrowdedKeys
from tastesync.operators.joins import lookup
from tastesync.operators.ranking import first_per_key
from tastesync.scratch import checkpoint, materialize

# Collections with up to this many vectors are processed in a single task.
MOST_VECTORS_TOGETHER = 50_000


def representative_vectors(user_vectors: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` vectors per user as centers by farthest-first traversal.

    The first center has the smallest id. Each later one is the vector farthest from the existing
    centers, with ties broken by smallest id. ``distance`` is a center's distance to the nearest
    earlier one. ``n_members`` counts the vectors nearest to it, with ties going to the earlier one.

    Regular collections are shuffled once. Skewed collections stay distributed across the cluster
    and are processed together, in one pass per center.
    """
    vectors = user_vectors.select("namespace", "id", "embedding")
    vectors = vectors.toDF("user_id", "point_id", "embedding")
    state = vectors.withColumns(
        {
            "distance": F.lit(None).cast("double"),
            "nearest": F.lit(1),
            "picked": F.lit(False),
        }
    )
    regular, skewed = CrowdedKeys(["user_id"], MOST_VECTORS_TOGETHER, state).split(
        state
    )
    selected = _select_in_single_pass(regular, k)
    return (
        selected
        if skewed.isEmpty()
        else selected.unionByName(_picked_in_passes(skewed, k))
    )


def _select_in_single_pass(state: DataFrame, k: int) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    distance_window = user_window.orderBy("picked", F.desc("distance"), "point_id")
    distance_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = state.withColumn(
        "own", F.lit(None).cast("struct<pick_no: int, distance: double>")
    )
    for pick_no in range(1, k + 1):
        candidate = F.when(~F.col("picked"), F.struct("point_id", "embedding"))
        state = state.withColumn("pick", F.first(candidate).over(distance_window))
        selection = F.struct(F.lit(pick_no).alias("pick_no"), "distance")
        selection = F.when(
            F.col("point_id") == F.col("pick.point_id"), selection
        ).otherwise(F.col("own"))
        state = _update_selection_state(state.withColumn("own", selection), pick_no)

    cluster_sizes = (
        F.count_if(F.col("nearest") == n).over(user_window) for n in range(1, k + 1)
    )
    selected = state.withColumn("sizes", F.array(*cluster_sizes)).filter(
        F.col("own").isNotNull()
    )
    n_members = F.element_at("sizes", F.col("own.pick_no")).alias("n_members")
    return selected.select(
        "user_id", "own.pick_no", "point_id", "own.distance", n_members
    )


def _picked_in_passes(state: DataFrame, k: int) -> DataFrame:
    selected = []
    for pick_no in range(1, k + 1):
        candidates = state.filter(~F.col("picked"))
        farthest = materialize(
            first_per_key(candidates, ["user_id"], [F.desc("distance"), "point_id"])
        )
        numbered = farthest.withColumn("pick_no", F.lit(pick_no))
        selected.append(numbered.select("user_id", "pick_no", "point_id", "distance"))

        centers = farthest.select(
            "user_id", F.struct("point_id", "embedding").alias("pick")
        )
        state = checkpoint(
            _update_selection_state(
                lookup(state, centers, ["user_id"], "left"), pick_no
            )
        )

    cluster_sizes = state.groupBy("user_id", F.col("nearest").alias("pick_no")).agg(
        F.count("*").alias("n_members")
    )
    return (
        union_all(selected)
        .join(cluster_sizes, ["user_id", "pick_no"], "left")
        .fillna({"n_members": 0})
    )


def _update_selection_state(state: DataFrame, pick_no: int) -> DataFrame:
    """Update each row for the new center in ``pick``, which is null once no candidates remain."""
    with_distance = state.withColumn("to_pick", distance("embedding", "pick.embedding"))
    is_closer = F.col("to_pick") < F.col("distance")
    updated = with_distance.withColumns(
        {
            "distance": F.least("distance", "to_pick"),
            "nearest": F.when(is_closer, pick_no).otherwise(F.col("nearest")),
            "picked": F.col("picked") | (F.col("point_id") == F.col("pick.point_id")),
        }
    )
    return updated.drop("pick", "to_pick")
