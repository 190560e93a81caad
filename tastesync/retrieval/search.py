"""Exact and approximate nearest-neighbour search, and similarity self-joins, by cosine."""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import fingerprint, lot
from tastesync.operators.counts import count_by_key, union_all
from tastesync.operators.joins import distinct_keys, lookup, anti_join
from tastesync.operators.ranking import first_per_key, top_n_per_key
from tastesync.retrieval import tiles
from tastesync.retrieval.cells import CellTree
from tastesync.scratch import checkpoint, materialize

logger = logging.getLogger(__name__)

# This sample size estimates recall to about one percentage point, regardless of index size.
CALIBRATION_QUERIES = 400

# Exact search falls back to brute force if queries probe more than this fraction of the cells.
_MOST_VISITS = 0.25

_FIRST_CALIBRATION_WIDTH = 64
_WIDTH_GROWTH_FACTOR = 4
_QUERY_KEY = ["scope", "query"]


def exact_matches(
    queries: DataFrame, items: DataFrame, count: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return each query's ``count`` most similar items, breaking ties by the smallest item key.

    The result has ``scope``, ``query``, ``item``, ``cosine`` and ``match_rank``. ``excluded``
    lists additional ``(query, tag)`` pairs to skip. A first pass over a query's nearest cells
    gives a lower bound on similarity. The query then probes only the cells that, given their
    centroid and radius, could contain an item meeting that bound.

    Each probe shuffles one row. If a sample of the queries shows that the vectors cluster too
    loosely to prune most cells, the search falls back to blockwise brute force, which gives the
    same result with a much smaller shuffle.
    """
    queries, tree = checkpoint(queries), CellTree.build(checkpoint(items))
    sample = materialize(
        queries.filter(lot(*_QUERY_KEY) * queries.count() <= CALIBRATION_QUERIES)
    )
    probe_stats = count_by_key(
        ["scope"],
        made=_find_candidate_cells(tree, sample, count, excluded),
        n_queries=sample,
        n_cells=distinct_keys(tree.items, ["scope", "cell"]),
    )
    n_probes, max_probes = probe_stats.agg(
        F.sum("made"), F.sum(F.col("n_queries") * F.col("n_cells"))
    ).first()
    if not n_probes or n_probes > _MOST_VISITS * max_probes:
        single_cell_dfs = (
            df.withColumn("cell", F.lit(0)) for df in (queries, tree.items)
        )
        return _best_in_cells(*single_cell_dfs, count, excluded)
    probes = _find_candidate_cells(tree, queries, count, excluded)
    return _rank_candidates(tree.candidates(queries, probes, count, excluded), count)


def approximate_matches(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    recall: float,
    excluded: DataFrame | None = None,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Approximate ``exact_matches``, returning about the fraction ``recall`` of the true matches.

    Each query probes its nearest cells. The number of cells is calibrated against brute force on a
    sample of about ``calibration_queries`` queries. Queries with too few matches are retried with
    more cells until they have enough or all cells are probed. A recall of 1 delegates to
    ``exact_matches``.
    """
    if recall >= 1:
        return exact_matches(queries, items, count, excluded)
    queries = checkpoint(queries)
    tree = CellTree.build(checkpoint(items))
    sample = materialize(
        queries.filter(lot(*_QUERY_KEY) * queries.count() <= calibration_queries)
    )
    width = _width_for(recall, tree, sample, count, excluded)
    logger.info("searching %d cells per query for a recall of %.2f", width, recall)

    # Most candidates are discarded, so shuffle numeric surrogate IDs, in key order to break ties.
    sorted_items = tree.items.withColumnRenamed("item", "key").orderBy("key")
    items_with_id = checkpoint(
        sorted_items.withColumn("item", F.monotonically_increasing_id())
    )
    tree = replace(tree, items=items_with_id).packed()
    completed_batches = []
    while True:
        routes = tree.routes(queries, width)
        matches = materialize(
            _rank_candidates(tree.candidates_along(routes, count, excluded), count)
        )
        partially_searched = tree.with_leaves_left(routes)
        retry_keys = materialize(
            anti_join(
                partially_searched,
                matches.filter(F.col("match_rank") == count),
                _QUERY_KEY,
            )
        )
        if retry_keys.isEmpty():
            keyed_matches = lookup(
                union_all([*completed_batches, matches]),
                items_with_id.select("item", "key"),
                ["item"],
            )
            return keyed_matches.select(
                *_QUERY_KEY, F.col("key").alias("item"), "cosine", "match_rank"
            )
        completed_batches.append(anti_join(matches, retry_keys, _QUERY_KEY))
        queries = checkpoint(queries.join(retry_keys, _QUERY_KEY, "left_semi"))
        width = width * _WIDTH_GROWTH_FACTOR


def similar_pairs(
    items: DataFrame, min_cosine: float, exact: bool = False
) -> DataFrame:
    """Return the pairs of items with different tags and a similarity of at least ``min_cosine``.

    The result has ``scope``, ``lesser``, ``greater`` and ``cosine``. Items are deduplicated by
    vector and tag before the search, so the cost scales with the output rather than quadratically
    with the number of duplicates. Unless ``exact`` is set, a pair separated by two cell boundaries
    can be missed; an exact search probes every cell that could contain a match.
    """
    fingerprinted = checkpoint(items.withColumn("kind", fingerprint("vector", "tag")))
    distinct_items = first_per_key(
        fingerprinted, ["scope", "kind"], ["item"]
    ).withColumn("item", F.col("kind"))
    pairs = _pairs_across_borders(checkpoint(distinct_items), min_cosine, exact)
    for side in ("left", "right"):
        item_keys = fingerprinted.select("scope", "kind", "item").toDF(
            "scope", side, f"{side}_item"
        )
        pairs = lookup(item_keys, pairs, ["scope", side])
    pair_cols = ("left_item", "right_item")
    return pairs.select(
        "scope",
        F.least(*pair_cols).alias("lesser"),
        F.greatest(*pair_cols).alias("greater"),
        "cosine",
    )


def _pairs_across_borders(
    items: DataFrame, min_cosine: float, exact: bool
) -> DataFrame:
    """Return each similar pair once, as ``(scope, left, right, cosine)``.

    ``min_cosine`` bounds the distance between two similar unit vectors. If a cell boundary
    separates them, one is within half that distance of the boundary and also probes the adjacent
    cell. A pair can be missed only if it is separated on more than one level of the tree.
    """
    tree = CellTree.build(items)
    boundary_margin = math.sqrt(2 - 2 * min_cosine) / 2
    queries = items.select("scope", "item", "vector", F.array("tag"))
    queries = queries.toDF(*_QUERY_KEY, "vector", "skip")
    if exact:
        max_angle = F.acos(F.lit(min_cosine))
        probes = tree.descend(queries.withColumn("angle", max_angle), tiles.overlapping)
    else:
        probes = tree.descend(queries, tiles.boundary_selector(boundary_margin))
    matches = tiles.score_cells(
        probes, tree.items, tiles.min_cosine_selector(min_cosine)
    )
    pair_cols = F.least("query", "item").alias("left"), F.greatest(
        "query", "item"
    ).alias("right")
    return materialize(
        matches.groupBy("scope", *pair_cols).agg(F.max("cosine").alias("cosine"))
    )


def _find_candidate_cells(
    tree: CellTree, queries: DataFrame, count: int, excluded: DataFrame | None
) -> DataFrame:
    """Return one row per query and cell that could contain one of its top ``count`` items.

    Cells are pruned using the ``count``-th best match in the query's nearest cells as a bound.
    """
    initial_matches = _best_in_cells(
        tree.nearest_cells(queries, 2), tree.items, count, excluded
    )
    lower_bounds = initial_matches.filter(F.col("match_rank") == count).select(
        *_QUERY_KEY, "cosine"
    )
    bounded_queries = queries.join(materialize(lower_bounds), _QUERY_KEY, "left")
    bounded_queries = bounded_queries.withColumn(
        "angle", F.acos(F.coalesce("cosine", F.lit(-1)))
    ).drop("cosine")
    return tree.descend(bounded_queries, tiles.overlapping)


def _best_in_cells(
    queries: DataFrame, items: DataFrame, count: int, excluded: DataFrame | None
) -> DataFrame:
    return _rank_candidates(
        tiles.score_cells(queries, items, tiles.top_k_selector(count), excluded), count
    )


def _rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(
        candidates, _QUERY_KEY[::-1], [F.desc("cosine"), "item"], count, "match_rank"
    )


def _width_for(
    recall: float,
    tree: CellTree,
    sample: DataFrame,
    count: int,
    excluded: DataFrame | None,
) -> int:
    """Return the minimum number of nearest cells to probe to reach ``recall`` on the sample."""
    if excluded is not None:
        excluded = excluded.join(
            F.broadcast(sample.select("query")), "query", "left_semi"
        )
    items_with_cell = tree.items.withColumn("item", F.struct("cell", "item"))
    single_cell_dfs = (
        df.withColumn("cell", F.lit(0)) for df in (sample, items_with_cell)
    )
    ground_truth = materialize(
        _best_in_cells(*single_cell_dfs, count, excluded).select(
            *_QUERY_KEY, "item.cell"
        )
    )
    width = _FIRST_CALIBRATION_WIDTH
    while True:
        coverage = ground_truth.join(
            tree.nearest_cells(sample, width), [*_QUERY_KEY, "cell"], "left"
        )
        match_widths = F.coalesce("needed_width", F.lit(width + 1))
        needed_width = math.ceil(
            coverage.agg(F.percentile(match_widths, recall)).first()[0] or 1
        )
        if needed_width <= width:
            return needed_width
        width *= _WIDTH_GROWTH_FACTOR
