"""Score queries against the items in their cell using bounded-size matrix multiplications.

A cell's queries and items are each hash-partitioned into blocks of about ``BLOCK_ROWS`` rows. A
*tile* pairs one query block with one item block. Regardless of cell size, a task holds one tile
in memory at a time and emits only its best-scoring pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tastesync.operators.counts import count_by_key
from tastesync.operators.joins import lookup
from tastesync.operators.matrices import to_unit_matrix
from tastesync.scratch import materialize
from tastesync.sources.schemas import build_struct

BLOCK_ROWS = 2048

# Sibling leaves (a family) are scored sequentially, so their tile can span this many blocks.
_BLOCKS_PER_FAMILY = 16

# A tile of several families (a pack) spans up to this many blocks, if the vector dimension allows.
_BLOCKS_PER_PACK = 64
_VALUES_PER_PACK = 2**23

_CELL_KEY = ["scope", "cell"]
_TILE_KEY = [*_CELL_KEY, "query_block", "item_block"]

# Angles near zero are only accurate to about the square root of the rounding error.
_ANGLE_TOLERANCE = 1e-6

# Maximum difference between the cosine and a matrix-product score with its tie-breaking offset.
_SCORE_TOLERANCE = 1e-9


class Tile(NamedTuple):
    """A tile's queries and items, the item unit vectors, and the query-item cosine matrix."""

    queries: pa.Table
    items: pa.Table
    directions: np.ndarray
    scores: np.ndarray


_PAIR_DTYPE = np.dtype(
    [("row", np.int32), ("column", np.int32), ("cosine", np.float64)]
)
_INT64_LIST_TYPE = pa.list_(pa.field("element", pa.int64()))

# Returns the row and column indices of the pairs to keep.
Selector = Callable[[Tile], tuple[np.ndarray, np.ndarray]]


def top_k_selector(count: int) -> Selector:
    """Select the top ``count`` items for each query, breaking ties by smallest item key."""

    def select(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        columns = _best_columns(tile.scores, count)
        return np.repeat(np.arange(len(columns)), columns.shape[1]), columns.ravel()

    return select


def min_cosine_selector(cosine: float) -> Selector:
    return lambda tile: np.nonzero(tile.scores >= cosine)


def boundary_selector(max_distance: float) -> Selector:
    """Select each query's nearest centroid and any whose boundary with it is within ``max_distance``."""

    def select(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        nearest = tile.directions[tile.scores.argmax(axis=1)]
        centroid_distances = np.sqrt(np.maximum(2 - 2 * nearest @ tile.directions.T, 0))
        score_gaps = tile.scores.max(axis=1, keepdims=True) - tile.scores
        return np.nonzero(score_gaps <= max_distance * centroid_distances + 1e-9)

    return select


def overlapping(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Select the pairs whose cones overlap. Each row's ``angle`` is the half-angle of its cone."""
    angle_sums = np.add.outer(
        tile.queries["angle"].to_numpy(), tile.items["angle"].to_numpy()
    )
    return np.nonzero(
        np.arccos(tile.scores.clip(-1, 1)) <= angle_sums + _ANGLE_TOLERANCE
    )


def score_cells(
    queries: DataFrame,
    items: DataFrame,
    select: Selector,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return ``(scope, query, item, cosine)`` for the pairs that ``select`` keeps in each tile.

    Both inputs need a ``cell`` column; a query has one row for each cell that it searches.
    ``excluded`` holds ``(query, tag)`` rows for queries that skip too many tags to fit in an array.
    The ``skip`` and ``tag`` columns are optional. An ``angle`` column is passed on to ``select``.
    """
    return _cogroup_by_tile(
        queries, items, excluded, partial(_score_tile, select=select), BLOCK_ROWS
    )


def best_in_leaves(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    excluded: DataFrame | None = None,
    tile_rows: int | None = None,
) -> DataFrame:
    """Like ``score_cells`` with ``top_k_selector``, but each query searches only some leaves.

    Each item has a ``leaf``, and each query lists the ``leaves`` to search in the cell. Regardless
    of how many it lists, its vector is shuffled once per tile and yields up to ``count`` matches.
    """
    score = partial(_score_family, count=count, block_rows=BLOCK_ROWS)
    return _cogroup_by_tile(
        queries, items, excluded, score, tile_rows or _BLOCKS_PER_FAMILY * BLOCK_ROWS
    )


def pack_rows(dimension: int) -> int:
    """Return the largest ``tile_rows`` suitable for ``best_in_leaves`` at this vector dimension."""
    row_limit = min(_VALUES_PER_PACK // dimension, _BLOCKS_PER_PACK * BLOCK_ROWS)
    return max(row_limit, _BLOCKS_PER_FAMILY * BLOCK_ROWS)


def with_nearest_centroid(items: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each item's nearest centroid in its cell as ``home``, and their ``cosine`` similarity."""
    schema = build_struct(items.schema, home=LongType(), cosine=DoubleType())
    return beside_centroids(
        items, centroids, "item", _add_homes, schema, 4 * BLOCK_ROWS
    )


def with_leaves(queries: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each query's ``leaves``: the ``quota`` nearest centroids in its cell, nearest first.

    If the centroids have a ``pack`` column, the leaves are sorted by pack first. ``packs`` then
    lists the query's packs, and ``starts`` holds the offset of each pack within ``leaves``.
    """
    pack_columns = ("packs", "starts") if "pack" in centroids.columns else ()
    schema = build_struct(
        queries.schema,
        **dict.fromkeys(("leaves", *pack_columns), ArrayType(LongType())),
    )
    append_leaves = partial(
        _add_leaves, most_scores=BLOCK_ROWS**2, added=("leaves", *pack_columns)
    )
    block_rows = _BLOCKS_PER_FAMILY * BLOCK_ROWS
    return beside_centroids(
        queries, centroids, "query", append_leaves, schema, block_rows
    )


def beside_centroids(
    rows: DataFrame,
    centroids: DataFrame,
    key: str,
    extend: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Cogroup each block of rows with all centroids of its cell and apply ``extend`` to add columns.

    Each row is processed in one group and keeps all its columns, so no ranking or join is needed
    afterwards.
    """
    n_blocks = F.ceil(F.count("*") / block_rows).alias(f"{key}_blocks")
    block_counts = materialize(rows.groupBy(*_CELL_KEY).agg(n_blocks))
    left = lookup(rows, block_counts, _CELL_KEY).select(
        *rows.columns, _hash_block(key).alias("block")
    )
    right = lookup(centroids, block_counts, _CELL_KEY).withColumn(
        "block", _explode_blocks(key)
    )
    left, right = (
        side.toDF(*side.columns).groupBy(*_CELL_KEY, "block") for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda block, cell_centroids: extend(
            block.drop_columns("block"), _sort_by_key(cell_centroids)
        ),
        schema,
    )


def _cogroup_by_tile(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    score: Callable[[pa.Table, pa.Table], pa.Table],
    tile_rows: int,
) -> DataFrame:
    block_counts = materialize(
        count_by_key(_CELL_KEY, n_queries=queries, n_items=items)
        .filter((F.col("n_queries") > 0) & (F.col("n_items") > 0))
        .select(
            *_CELL_KEY,
            *(F.ceil(F.col(n) / tile_rows) for n in ("n_queries", "n_items")),
        )
        .toDF(*_CELL_KEY, "query_blocks", "item_blocks")
    )
    items = lookup(items, block_counts, _CELL_KEY).withColumn(
        "item_block", _hash_block("item")
    )
    queries = lookup(queries, block_counts, _CELL_KEY).withColumn(
        "query_block", _hash_block("query")
    )
    queries = queries.withColumn("item_block", _explode_blocks("item"))
    pair_schema = StructType(
        [queries.schema["scope"], queries.schema["query"], items.schema["item"]]
    )
    if excluded is not None:
        queries = queries.unionByName(
            _exclusions(items, excluded), allowMissingColumns=True
        )
    items = items.withColumn("query_block", _explode_blocks("query"))

    query_tiles = _group_by_tile(queries, "query", "skip", "leaves", "excluded")
    return query_tiles.cogroup(
        _group_by_tile(items, "item", "tag", "leaf")
    ).applyInArrow(
        lambda left, right: score(_merge_exclusions(left), right),
        pair_schema.add("cosine", DoubleType()),
    )


def _group_by_tile(rows: DataFrame, *extra_columns: str) -> GroupedData:
    columns = [
        name
        for name in (*_TILE_KEY, "vector", "angle", *extra_columns)
        if name in rows.columns
    ]
    return rows.select(*columns).toDF(*columns).groupBy(*_TILE_KEY)


def _hash_block(side: str) -> Column:
    return F.pmod(F.xxhash64(side), F.col(f"{side}_blocks"))


def _explode_blocks(side: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1))


def _exclusions(items: DataFrame, excluded: DataFrame) -> DataFrame:
    """Build rows for each ``excluded`` tag in the tiles where its query could match a tagged item.

    These rows are unioned with the queries, because a join would reshuffle every query vector.
    """
    tag_locations = items.select("tag", *_CELL_KEY, "item_block", "query_blocks")
    exclusions = lookup(excluded, tag_locations, ["tag"]).withColumn(
        "query_block", _hash_block("query")
    )
    return exclusions.select(*_TILE_KEY, "query", F.col("tag").alias("excluded"))


def _merge_exclusions(rows: pa.Table) -> pa.Table:
    """Return a tile's query rows, with the tags from ``_exclusions`` merged into ``skip``."""
    if "excluded" not in rows.column_names:
        return rows
    queries = rows.filter(rows["excluded"].is_null())
    exclusions = rows.select(["query", "excluded"]).drop_null()
    query_indices = pc.index_in(exclusions["query"], queries["query"].combine_chunks())
    skip = queries["skip"].combine_chunks()
    tags = pa.chunked_array(
        [
            skip.flatten(),
            *exclusions["excluded"].filter(query_indices.is_valid()).chunks,
        ]
    )
    query_indices = np.append(
        pc.list_parent_indices(skip).to_numpy(), query_indices.drop_null().to_numpy()
    )
    order = query_indices.argsort()
    offsets = (
        query_indices[order].searchsorted(np.arange(len(queries) + 1)).astype(np.int32)
    )
    skip = pa.ListArray.from_arrays(offsets, tags.take(order).combine_chunks())
    return queries.drop_columns(["skip", "excluded"]).append_column("skip", skip)


def _score_tile(queries: pa.Table, items: pa.Table, select: Selector) -> pa.Table:
    items = _sort_by_key(items)
    return _pairs_to_table(queries, items, _kept_pairs(queries, items, select))


def _add_homes(items: pa.Table, centroids: pa.Table) -> pa.Table:
    pairs = _kept_pairs(items, centroids, top_k_selector(1))
    assigned = items.take(pairs["row"]).append_column(
        "home", centroids["item"].take(pairs["column"])
    )
    return assigned.append_column("cosine", pa.array(pairs["cosine"]))


def _add_leaves(
    queries: pa.Table, centroids: pa.Table, most_scores: int, added: Sequence[str]
) -> pa.Table:
    if len(queries) and len(centroids):
        leaf_ids = centroids["item"].to_numpy()
        centroid_vectors = to_unit_matrix(centroids["vector"])
        packs = (
            centroids["pack"].to_numpy()
            if "packs" in added
            else np.zeros_like(leaf_ids)
        )
        batches = queries.to_batches(max(most_scores // len(centroids), 1))
        routes = pa.concat_tables(
            _routes(batch, leaf_ids, centroid_vectors, packs) for batch in batches
        )
    else:
        routes = dict.fromkeys(added, pa.array([[]] * len(queries), _INT64_LIST_TYPE))
    for name in added:
        queries = queries.append_column(name, routes[name])
    return queries


def _routes(
    queries: pa.RecordBatch,
    names: np.ndarray,
    centroid_vectors: np.ndarray,
    packs: np.ndarray,
) -> pa.Table:
    scores = to_unit_matrix(queries["vector"]) @ centroid_vectors.T
    quotas = queries["quota"].to_numpy()
    columns = _best_columns(scores, quotas.max())
    columns = np.take_along_axis(
        columns, np.argsort(-np.take_along_axis(scores, columns, 1)), 1
    )
    ranks = packs[columns].argsort(kind="stable")
    columns = np.take_along_axis(columns, ranks, 1)
    is_selected = (ranks < quotas[:, None]) & np.isfinite(
        np.take_along_axis(scores, columns, 1)
    )
    rows = is_selected.nonzero()[0]
    selected = columns[is_selected]
    pack_starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(packs[selected], prepend=-1)
    )

    def group_by_query(query_indices: np.ndarray, values: np.ndarray) -> pa.ListArray:
        offsets = query_indices.searchsorted(np.arange(len(queries) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values, _INT64_LIST_TYPE)

    return pa.table(
        {
            "leaves": group_by_query(rows, names[selected]),
            "packs": group_by_query(rows[pack_starts], packs[selected[pack_starts]]),
            "starts": group_by_query(
                rows[pack_starts], pack_starts - rows.searchsorted(rows[pack_starts])
            ),
        }
    )


def _best_columns(scores: np.ndarray, count: int) -> np.ndarray:
    k = min(count, scores.shape[1])
    # Items are sorted by key, so this offset breaks ties by key. It only outweighs rounding noise.
    scores -= np.arange(scores.shape[1]) * 1e-14
    return np.argpartition(scores, -k, axis=1)[:, -k:]


def _score_family(
    queries: pa.Table, items: pa.Table, count: int, block_rows: int
) -> pa.Table:
    """Score leaf by leaf, tracking each query's top ``count`` scores to prune lower-scoring leaves."""
    queries = queries.combine_chunks()
    items = _sort_by_key(items)
    if not (len(queries) and len(items)):
        return _pairs_to_table(queries, items, np.empty(0, _PAIR_DTYPE))
    left = to_unit_matrix(queries["vector"])
    right = to_unit_matrix(items["vector"])
    top_scores = np.full((len(queries), count), -2.0)

    def prune(pairs: np.ndarray) -> np.ndarray:
        return pairs[pairs["cosine"] >= top_scores[pairs["row"], 0] - _SCORE_TOLERANCE]

    def rerank(candidates: list[np.ndarray]) -> np.ndarray:
        pairs = prune(np.concatenate(candidates))
        pairs["cosine"] = _pairwise_dots(left, right, pairs["row"], pairs["column"])
        return _top_k_per_row(pairs, count)

    candidates, n_candidates = [np.empty(0, _PAIR_DTYPE)], 0
    for rows, columns in _meetings(queries, items, block_rows):
        scores = left[rows] @ right[columns].T
        has_candidate = scores.max(axis=1) >= top_scores[rows, 0] - _SCORE_TOLERANCE
        rows = rows[has_candidate]
        scores = scores[has_candidate]
        if len(rows) and "skip" in queries.column_names and "tag" in items.column_names:
            scores[
                _find_skipped_pairs(
                    queries["skip"].take(rows), items["tag"].take(columns)
                )
            ] = -np.inf
        top_indices = _best_columns(scores, count)
        new_scores = np.take_along_axis(scores, top_indices, 1)
        top_scores[rows] = np.sort(np.hstack([top_scores[rows], new_scores]))[
            :, -count:
        ]
        pairs = np.empty(top_indices.shape, _PAIR_DTYPE)
        pairs["row"], pairs["column"], pairs["cosine"] = (
            rows[:, None],
            columns[top_indices],
            new_scores,
        )
        candidates.append(prune(pairs.ravel()))
        n_candidates += len(candidates[-1])
        if n_candidates > block_rows**2:
            candidates, n_candidates = [rerank(candidates)], 0
    return _pairs_to_table(queries, items, rerank(candidates))


def _meetings(
    queries: pa.Table, items: pa.Table, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each leaf's queries and items, one pair of blocks at a time."""
    item_leaves = items["leaf"].to_numpy()
    item_order = item_leaves.argsort(kind="stable")
    leaf_ids, starts = np.unique(item_leaves[item_order], return_index=True)
    items_by_leaf = np.split(item_order, starts[1:])
    batch_size = _BLOCKS_PER_FAMILY * block_rows
    for start in range(0, len(queries), batch_size):
        leaves = queries["leaves"].slice(start, batch_size).combine_chunks()
        probed_leaves = leaves.flatten().to_numpy()
        order = probed_leaves.argsort(kind="stable")
        query_indices = np.arange(start, start + len(leaves)).repeat(
            leaves.value_lengths().to_numpy()
        )
        probed_leaves = probed_leaves[order]
        query_indices = query_indices[order]
        for leaf, columns in zip(leaf_ids, items_by_leaf):
            lo, hi = probed_leaves.searchsorted([leaf, leaf + 1])
            if lo < hi:
                sides = query_indices[lo:hi], columns
                yield from product(*(_in_blocks(side, block_rows) for side in sides))


def _in_blocks(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(indices, range(size, len(indices), size))


def _top_k_per_row(pairs: np.ndarray, count: int) -> np.ndarray:
    pairs = pairs[np.lexsort((pairs["column"], -pairs["cosine"], pairs["row"]))]
    return pairs[
        np.arange(len(pairs)) - pairs["row"].searchsorted(pairs["row"]) < count
    ]


def _kept_pairs(queries: pa.Table, items: pa.Table, select: Selector) -> np.ndarray:
    """Score all pairs in one matrix product and apply ``select``. Items must be sorted by key."""
    if not (len(queries) and len(items)):
        return np.empty(0, _PAIR_DTYPE)
    left = to_unit_matrix(queries["vector"])
    right = to_unit_matrix(items["vector"])
    scores = left @ right.T
    if "skip" in queries.column_names and "tag" in items.column_names:
        scores[_find_skipped_pairs(queries["skip"], items["tag"])] = -np.inf
    rows, columns = select(Tile(queries, items, right, scores))
    is_valid = np.isfinite(scores[rows, columns])
    pairs = np.empty(is_valid.sum(), _PAIR_DTYPE)
    pairs["row"], pairs["column"] = rows[is_valid], columns[is_valid]
    pairs["cosine"] = _pairwise_dots(left, right, pairs["row"], pairs["column"])
    return pairs


def _pairs_to_table(queries: pa.Table, items: pa.Table, pairs: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "scope": queries["scope"].take(pairs["row"]),
            "query": queries["query"].take(pairs["row"]),
            "item": items["item"].take(pairs["column"]),
            "cosine": pairs["cosine"],
        }
    )


def _find_skipped_pairs(
    skip: pa.ChunkedArray, tags: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where an item's tag is in the query's ``skip`` list."""
    skip = skip.combine_chunks()
    tags = tags.combine_chunks()
    # Identify each tag by the index of its first occurrence.
    tag_indices = pc.index_in(skip.flatten(), tags, skip_nulls=True)
    query_indices = (
        pc.list_parent_indices(skip).filter(tag_indices.is_valid()).to_numpy()
    )
    unique_queries, inverse = np.unique(query_indices, return_inverse=True)
    skip_mask = np.zeros((len(unique_queries), len(tags)), bool)
    skip_mask[inverse, tag_indices.drop_null().to_numpy()] = True
    rows, columns = np.nonzero(skip_mask[:, pc.index_in(tags, tags).to_numpy()])
    return unique_queries[rows], columns


def _sort_by_key(items: pa.Table) -> pa.Table:
    keys = items.select(["item"])
    while any(pa.types.is_struct(dtype) for dtype in keys.schema.types):
        keys = keys.flatten()
    return items.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _pairwise_dots(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each ``(row, column)`` pair.

    Unlike a matrix product, this gives equal vectors bitwise-identical scores.
    """
    dots = np.empty(len(rows))
    for start in range(0, len(rows), BLOCK_ROWS):
        chunk = slice(start, start + BLOCK_ROWS)
        dots[chunk] = (left[rows[chunk]] * right[columns[chunk]]).sum(axis=1)
    return dots.clip(-1, 1)
