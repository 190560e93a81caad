"""Group neighbouring cells into packs that are searched together.

As an index grows, a query's nearest leaves spread over more cells. Replicating the query for each
cell would make the shuffle grow faster than the data, so cells are grouped into a few packs of
similar size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.operators.matrices import to_matrix
from tastesync.scratch import materialize

# Cells are never split, so pack sizes vary. This fill target keeps most packs within the limit.
_FILL_FACTOR = 0.75

# Query load is skewed across packs; several packs per core help balance it.
_PACKS_PER_CORE = 2


def assign_packs(level: DataFrame, items: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(scope, cell, pack)`` for the cells of the tree ``level`` that contain ``items``.

    Creates a few packs per core, or more if needed to keep them within ``max_rows`` items.
    Only sibling cells share a pack, and the pack ID is the ID of one of those cells.
    """
    cell_sizes = items.groupBy("scope", F.col("cell").alias("item")).count()
    cells = materialize(level.join(cell_sizes, ["scope", "item"]))
    n_items = cells.agg(F.sum("count")).first()[0] or 1
    n_cores = level.sparkSession.sparkContext.defaultParallelism
    target_pack_rows = min(n_items / n_cores / _PACKS_PER_CORE, _FILL_FACTOR * max_rows)

    def pack_siblings(siblings: pa.Table) -> pa.Table:
        siblings = siblings.sort_by("item")
        cell_ids = siblings["item"].to_numpy()
        weights = siblings["count"].to_numpy()
        n_packs = math.ceil(weights.sum() / target_pack_rows)
        pack_ids = _bisect_cells(
            cell_ids, to_matrix(siblings["vector"]), weights, n_packs
        )
        return pa.table(
            {"scope": siblings["scope"], "cell": cell_ids, "pack": pack_ids}
        )

    schema = "scope string, cell long, pack long"
    return materialize(
        cells.groupBy("scope", "cell").applyInArrow(pack_siblings, schema)
    )


def _bisect_cells(
    cell_ids: np.ndarray, centroids: np.ndarray, weights: np.ndarray, n_packs: int
) -> np.ndarray:
    """Return each cell's pack ID by recursive bisection along the centroids' principal axis."""
    if n_packs >= len(cell_ids):
        return cell_ids
    if n_packs == 1:
        return np.full_like(cell_ids, cell_ids.min())
    centred = centroids - centroids.mean(axis=0)
    order = np.linalg.eigh(np.nan_to_num(centred @ centred.T))[1][:, -1].argsort()
    n_left_packs = n_packs // 2
    imbalance = weights[order[:-1]].cumsum() - weights.sum() * n_left_packs / n_packs
    halves = np.split(order, [np.abs(imbalance).argmin() + 1])
    pack_ids = np.empty_like(cell_ids)
    for half, n_half_packs in zip(halves, (n_left_packs, n_packs - n_left_packs)):
        pack_ids[half] = _bisect_cells(
            cell_ids[half], centroids[half], weights[half], n_half_packs
        )
    return pack_ids
