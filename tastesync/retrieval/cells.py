"""Hierarchical k-means index that clusters similar vectors into cells to prune the search space.

The tree gains a level whenever the largest scope grows by a factor of ``FANOUT``, so leaf size
stays constant. Each level is a DataFrame. The index is trained on all rows and is never broadcast
or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.vectors import infer_dimension
from tastesync.operators.joins import lookup
from tastesync.operators.matrices import to_lists, to_unit_matrix
from tastesync.operators.ranking import top_n_per_key
from tastesync.retrieval import tiles
from tastesync.retrieval.packs import assign_packs
from tastesync.scratch import checkpoint, materialize

CELL_ROWS = 128
FANOUT = 128

# A region is a subtree with up to about this many leaves, few enough for one task to rank.
REGION_LEAVES = 65_536

# Cell ID = parent ID * _MAX_CHILDREN + the cell's index among its siblings.
_MAX_CHILDREN = 256
_TRAINING_BLOCK_ROWS = 8192
_TRAINING_STEPS = 10

_CELL_KEY = ["scope", "cell"]
_QUERY_KEY = ["scope", "query"]
_CENTROID_SCHEMA = (
    "scope string, cell long, block long, n_children long, lot long, vector array<double>,"
    " weight double"
)


@dataclass(frozen=True)
class CellTree:
    """Index of ``items``, each with its leaf ID in ``cell``, and the tree's ``levels``, top first.

    Each level has one row per cell: ``cell`` is the parent ID, ``item`` the cell's own ID,
    ``vector`` its centroid and ``angle`` the maximum angle between the centroid and a member.
    The first ``region_depth`` levels route to the regions; if it is 0, each scope is one region.
    """

    items: DataFrame
    levels: list[DataFrame]
    region_depth: int = 0

    @classmethod
    def build(cls, items: DataFrame) -> "CellTree":
        assigned_items = _assign_root_cell(items)
        max_scope_rows = (
            items.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        n_leaves = max(max_scope_rows / CELL_ROWS, 1)
        depth = max(math.ceil(math.log(n_leaves, FANOUT)), 1)
        levels = []
        for height in reversed(range(depth)):
            cell_rows = CELL_ROWS * n_leaves ** (height / depth)
            centroids = materialize(
                _centroids(assigned_items, cell_rows, max_scope_rows)
            )
            clustered_items = checkpoint(
                tiles.with_nearest_centroid(assigned_items, centroids)
            )
            members = clustered_items.groupBy("scope", F.col("home").alias("item"))
            radii = members.agg(F.acos(F.min("cosine")).alias("angle"))
            levels.append(materialize(centroids.join(radii, ["scope", "item"])))
            assigned_items = clustered_items.drop("cell", "cosine").withColumnRenamed(
                "home", "cell"
            )
        exceeds_region_size = (
            n_leaves ** (height / depth) > REGION_LEAVES
            for height in range(2, depth + 1)
        )
        return cls(assigned_items, levels, sum(exceeds_region_size))

    def descend(
        self, queries: DataFrame, select: tiles.Selector, width: int | None = None
    ) -> DataFrame:
        """Traverse the tree and return one row per query and leaf ``cell`` chosen by ``select``.

        If ``width`` is set, run a beam search that keeps only that many of the nearest cells per
        level. ``needed_width`` is then the minimum beam width that still reaches the leaf.
        """
        probes = _assign_root_cell(queries).withColumn("needed_width", F.lit(1))
        for depth, level in enumerate(self.levels):
            children = tiles.score_cells(probes, level, select)
            if width:
                order = [F.desc("cosine"), "item"]
                children = top_n_per_key(
                    children, _QUERY_KEY, order, width, "needed_width"
                )
            if width and depth:
                parent_widths = probes.select(
                    *_QUERY_KEY, "cell", F.col("needed_width").alias("above")
                )
                children = children.withColumn(
                    "cell", F.expr(f"item div {_MAX_CHILDREN}")
                )
                children = children.join(parent_widths, [*_QUERY_KEY, "cell"])
                children = children.withColumn(
                    "needed_width", F.greatest("needed_width", "above")
                )
            children = children.drop("cell", "cosine", "above").withColumnRenamed(
                "item", "cell"
            )
            probes = queries.join(materialize(children), _QUERY_KEY)
        return probes

    def packed(self) -> "CellTree":
        """Return this tree with a ``pack`` for each leaf and item. Sibling leaves share a pack."""
        items, (*upper_levels, leaves) = _move_to_parent_cell(self.items), self.levels
        if upper_levels:
            packs = assign_packs(upper_levels[-1], items, self._pack_rows())
            items, leaves = (lookup(df, packs, _CELL_KEY) for df in (items, leaves))
        else:
            items, leaves = (
                df.withColumn("pack", F.col("cell")) for df in (items, leaves)
            )
        items = items.drop("cell").withColumnRenamed("leaf", "cell")
        return CellTree(items, [*upper_levels, leaves], self.region_depth)

    def routes(self, queries: DataFrame, width: int) -> DataFrame:
        """Return one row per query and region, with the ``leaves`` to probe, nearest first.

        A query probes ``width`` leaves in its nearest region and ``width // n**2`` in the n-th
        nearest. Leaves are selected within a task, so a wider search yields longer arrays rather
        than more rows.
        """
        region_tree = CellTree(self.items, self.levels[: self.region_depth])
        n_regions = math.isqrt(width)
        probes = region_tree.descend(
            queries, tiles.top_k_selector(n_regions), n_regions
        )
        leaves = self.levels[-1]
        for _ in self.levels[self.region_depth : -1]:
            leaves = leaves.withColumn("cell", F.expr(f"cell div {_MAX_CHILDREN}"))
        probes = probes.withColumn(
            "leaf_cost", F.col("needed_width") * F.col("needed_width")
        )
        probes = probes.withColumn("quota", F.expr(f"{width} div leaf_cost")).drop(
            "needed_width"
        )
        return checkpoint(tiles.with_leaves(probes, leaves).drop("cell", "quota"))

    def nearest_cells(self, queries: DataFrame, width: int) -> DataFrame:
        """Explode ``routes`` into one row per query and leaf ``cell``, with ``needed_width``."""
        probes = self.routes(queries, width).select(
            "*", F.posexplode("leaves").alias("n", "cell")
        )
        needed_width = (F.col("n") + 1) * F.col("leaf_cost").cast("long")
        return probes.withColumn("needed_width", needed_width).drop(
            "n", "leaves", "leaf_cost"
        )

    def with_leaves_left(self, routes: DataFrame) -> DataFrame:
        """Return the keys of queries whose ``routes`` do not cover every leaf in their scope."""
        leaf_counts = materialize(self.levels[-1].groupBy("scope").count())
        probe_counts = routes.groupBy(*_QUERY_KEY).agg(
            F.sum(F.size("leaves")).alias("n_visited")
        )
        return (
            lookup(probe_counts, leaf_counts, ["scope"])
            .filter("n_visited < count")
            .select(*_QUERY_KEY)
        )

    def candidates(
        self,
        queries: DataFrame,
        probes: DataFrame,
        count: int,
        excluded: DataFrame | None,
    ) -> DataFrame:
        """Return scored pairs that include each query's top ``count`` items in its probed leaves.

        Sibling leaves are searched together, so a query is shuffled only once per parent cell.
        """
        routes = _move_to_parent_cell(probes).groupBy(*_QUERY_KEY, "cell")
        routes = routes.agg(F.collect_list("leaf").alias("leaves"))
        routed_queries = queries.join(materialize(routes), _QUERY_KEY)
        return tiles.best_in_leaves(
            routed_queries, _move_to_parent_cell(self.items), count, excluded
        )

    def candidates_along(
        self, routes: DataFrame, count: int, excluded: DataFrame | None
    ) -> DataFrame:
        """Return scored pairs like ``candidates``, given the ``routes`` of a ``packed`` tree.

        A query is shuffled only once per pack, however many of the pack's cells it probes.
        """
        start = F.get("starts", "n")
        end = F.coalesce(F.get("starts", F.col("n") + 1), F.size("leaves"))
        pack_routes = routes.select("*", F.posexplode("packs").alias("n", "cell"))
        routed_queries = pack_routes.withColumn(
            "leaves", F.slice("leaves", start + 1, end - start)
        )
        items = self.items.withColumns({"leaf": F.col("cell"), "cell": F.col("pack")})
        return tiles.best_in_leaves(
            routed_queries, items, count, excluded, self._pack_rows()
        )

    def _pack_rows(self) -> int:
        return tiles.pack_rows(infer_dimension(self.levels[-1], "vector"))


def _move_to_parent_cell(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"leaf": F.col("cell"), "cell": F.expr(f"cell div {_MAX_CHILDREN}")}
    )


def _assign_root_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.lit(0).cast("long"))


def _centroids(
    assigned_items: DataFrame, cell_rows: float, max_scope_rows: int
) -> DataFrame:
    """Train centroids that split each cell into children of about ``cell_rows`` members.

    Each block of a cell's rows is clustered independently. The weighted centroids of several
    blocks are then merged and reclustered until one block remains (Guha et al., 2003).
    """
    cell_sizes = assigned_items.groupBy(*_CELL_KEY).agg(
        F.least(F.ceil(F.count("*") / cell_rows), F.lit(_MAX_CHILDREN)).alias(
            "n_children"
        ),
        F.ceil(F.count("*") / _TRAINING_BLOCK_ROWS).alias("n_blocks"),
    )
    points = lookup(assigned_items, materialize(cell_sizes), _CELL_KEY).select(
        *_CELL_KEY,
        F.pmod(F.hash("item"), "n_blocks").alias("block"),
        "n_children",
        F.xxhash64("item").alias("lot"),
        "vector",
        F.lit(1.0).alias("weight"),
    )
    n_blocks = math.ceil(max_scope_rows / _TRAINING_BLOCK_ROWS)
    merge_factor = _TRAINING_BLOCK_ROWS // _MAX_CHILDREN
    while True:
        points = points.groupBy(*_CELL_KEY, "block").applyInArrow(
            _spherical_k_means, _CENTROID_SCHEMA
        )
        if n_blocks <= 1:
            child_id = F.col("cell") * _MAX_CHILDREN + F.col("lot")
            return points.select(*_CELL_KEY, child_id.alias("item"), "vector")
        points = points.withColumn("block", F.floor(F.col("block") / merge_factor))
        n_blocks = math.ceil(n_blocks / merge_factor)


def _spherical_k_means(block: pa.Table) -> pa.Table:
    block = block.sort_by([("lot", "ascending"), ("weight", "descending")])
    points = to_unit_matrix(block["vector"])
    weights = block["weight"].to_numpy()
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(unique_indices)[: block["n_children"][0].as_py()]]
    for _ in range(_TRAINING_STEPS):
        labels = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points * weights[:, None])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    group_columns = {
        name: block[name][: len(centroids)]
        for name in (*_CELL_KEY, "block", "n_children")
    }
    return pa.table(
        {
            **group_columns,
            "lot": np.arange(len(centroids)),
            "vector": to_lists(centroids),
            "weight": np.bincount(labels, weights, len(centroids)),
        }
    )
