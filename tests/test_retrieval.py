from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tastesync.encoders.sql import QUERY_TEXT_EMBEDDINGS
from tastesync.retrieval import cells, queries, search, sql, tiles
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    to_sorted_rows,
    run_sql,
)
from tests.support.tables import DIMENSION, embedding, read_rows, vector, write_tables


class BruteForceChecker:
    """Validates each query's matches against a brute-force search and tracks overall recall."""

    def __init__(self, folder):
        self.items = [
            row for row in read_rows(folder, "item_vectors") if any(row["embedding"])
        ]
        matrix = np.array([row["embedding"] for row in self.items])
        self._units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        self._among_the_best = []

    def check(self, matches, query, allowed):
        cosines = self._units @ query / np.linalg.norm(query)
        candidates = {
            (item["namespace"], item["id"]): cosine
            for item, cosine, is_allowed in zip(self.items, cosines, allowed)
            if is_allowed
        }
        top_scores = sorted(candidates.values(), reverse=True)[:10]
        matches = sorted(matches)
        assert [rank for rank, _, _ in matches] == list(range(1, len(top_scores) + 1))
        assert len({key for _, key, _ in matches}) == len(top_scores)
        scores = [cosine for _, _, cosine in matches]
        assert scores == sorted(scores, reverse=True)
        assert np.allclose(
            scores, [candidates[key] for _, key, _ in matches], rtol=0, atol=1e-7
        )
        self._among_the_best += [score >= top_scores[-1] - 1e-6 for score in scores]

    def recall(self):
        return np.mean(self._among_the_best)


def similar_items_recall(spark, folder, **options):
    matches = defaultdict(list)
    for namespace, point_id, rank, match_id, cosine in to_sorted_rows(
        queries.similar_items_approx(spark, folder, **options)
    ):
        matches[namespace, point_id].append((rank, (namespace, match_id), cosine))
    checker = BruteForceChecker(folder)
    namespaces = np.array([item["namespace"] for item in checker.items])
    listings = np.array(
        [
            (item["metadata"] or {}).get("listing_id") or f"#{item['id']}"
            for item in checker.items
        ]
    )
    for item, listing in zip(checker.items, listings):
        allowed = (namespaces == item["namespace"]) & (listings != listing)
        checker.check(
            matches.pop((item["namespace"], item["id"]), []), item["embedding"], allowed
        )
    assert not matches
    return checker.recall()


def group_by_query(matches_df):
    matches = defaultdict(list)
    for query, rank, namespace, point_id, cosine in to_sorted_rows(matches_df):
        matches[query].append((rank, (namespace, point_id), cosine))
    return matches


@parametrize_by_job(
    (queries.new_listing_matches, sql.NEW_LISTING_MATCHES),
    (queries.relisted_item_pairs_approx, sql.RELISTED_PAIRS),
)
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(job(spark, any_dir), sql, any_dir)


@parametrize_by_job(
    (queries.new_listing_matches, sql.NEW_LISTING_MATCHES),
    (queries.relisted_item_pairs_approx, sql.RELISTED_PAIRS),
)
def test_results_are_independent_of_tile_size(
    spark, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 2)
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_duplicate_vectors_pair_only_across_listings(spark, tmp_path):
    listings = ["L1"] * 40 + ["L2"] * 2
    rows = [
        vector("top", f"p{n}", embedding(1), listing_id=id)
        for n, id in enumerate(listings)
    ]
    rows += [vector("top", "near", embedding(1, 0.125), listing_id="L2")]
    folder = write_tables(tmp_path, item_vectors=rows)
    pairs_df = queries.relisted_item_pairs_approx(spark, folder)
    assert_matches_sql(pairs_df, sql.RELISTED_PAIRS, folder)
    assert pairs_df.count() == 40 * 3


def test_similar_items_recall(spark, any_dir):
    assert similar_items_recall(spark, any_dir) >= 0.9


def test_similar_items_recall_with_many_duplicates_in_one_listing(spark, tmp_path):
    values = np.random.default_rng(0).integers(-512, 512, (900, DIMENSION)) / 1024
    indices = [n if n % 3 else 0 for n in range(900)]
    rows = [
        vector("top", f"p{n}", values[i], listing_id=f"L{i}")
        for n, i in enumerate(indices)
    ]
    assert similar_items_recall(spark, write_tables(tmp_path, item_vectors=rows)) >= 0.9


def test_query_with_too_few_matches_probes_more_cells(spark, tmp_path):
    # Two tight clusters, one per listing, so a vector's own cell contains no candidates.
    noise = np.random.default_rng(0).integers(-9, 9, (300, DIMENSION)) / 1024
    rows = [
        vector(
            "top", f"p{n}", noise[n] + np.eye(DIMENSION)[n % 2], listing_id=f"L{n % 2}"
        )
        for n in range(300)
    ]
    similar_items_recall(spark, write_tables(tmp_path, item_vectors=rows), recall=0.0)


def test_multilevel_tree_preserves_recall_and_exact_results(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_ROWS", 4)
    monkeypatch.setattr(cells, "FANOUT", 8)
    assert similar_items_recall(spark, shop_dir) >= 0.9
    monkeypatch.setattr(cells, "CELL_ROWS", 1)
    monkeypatch.setattr(cells, "FANOUT", 3)
    monkeypatch.setattr(search, "_MOST_VISITS", 1)
    exact_df = queries.new_listing_matches(spark, shop_dir)
    assert_matches_sql(exact_df, sql.NEW_LISTING_MATCHES, shop_dir)


@pytest.mark.parametrize(
    "find", [search.exact_matches, partial(search.approximate_matches, recall=0.9)]
)
def test_scored_pair_count_grows_subquadratically(spark, monkeypatch, find):
    score_cells = tiles.score_cells
    best_in_leaves = tiles.best_in_leaves
    pair_counts = []

    def count_pairs(left, right, key):
        n_left, n_right = (
            dict(df.groupBy(key).count().collect()) for df in (left, right)
        )
        pair_counts[-1] += sum(
            count * n_right.get(cell, 0) for cell, count in n_left.items()
        )

    def spy_score_cells(left, right, *args):
        count_pairs(left, right, "cell")
        return score_cells(left, right, *args)

    def spy_best_in_leaves(left, right, *args):
        count_pairs(left.selectExpr("explode(leaves) AS leaf"), right, "leaf")
        return best_in_leaves(left, right, *args)

    def spy_beside_centroids(left, right, *args):
        count_pairs(left, right, "cell")
        return beside_centroids(left, right, *args)

    beside_centroids = tiles.beside_centroids
    monkeypatch.setattr(tiles, "beside_centroids", spy_beside_centroids)
    monkeypatch.setattr(tiles, "score_cells", spy_score_cells)
    monkeypatch.setattr(tiles, "best_in_leaves", spy_best_in_leaves)
    rng = np.random.default_rng(0)
    for size in (2_000, 10_000):
        points = rng.normal(size=(size // 200, 16)).repeat(200, axis=0)
        points += rng.normal(0, 0.05, points.shape)
        items_pdf = pd.DataFrame(
            dict(scope="", item=range(size), vector=points.tolist())
        )
        items_df = spark.createDataFrame(items_pdf)
        pair_counts.append(0)
        assert (
            find(items_df.withColumnRenamed("item", "query"), items_df, 3).count()
            == 3 * size
        )
    assert pair_counts[1] < 12 * pair_counts[0] and pair_counts[1] < 0.2 * size**2


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_batched_sibling_leaf_search_matches_per_leaf_search(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(cells, "CELL_ROWS", 30)
    points = np.random.default_rng(0).normal(size=(600, 8))
    points[::3] = points[0]
    data = dict(
        scope="", item=range(600), vector=points.tolist(), tag=np.arange(600) % 50
    )
    items_df = spark.createDataFrame(pd.DataFrame(data))
    queries_df = items_df.selectExpr(
        "scope", "item AS query", "vector", "array(tag) AS skip"
    )
    excluded_df = items_df.selectExpr("item AS query", "item % 7 AS tag")
    tree = cells.CellTree.build(items_df)
    probes_df = tree.nearest_cells(queries_df, 6)
    expected = to_sorted_rows(
        search._best_in_cells(probes_df, tree.items, 5, excluded_df)
    )

    monkeypatch.setattr(tiles, "BLOCK_ROWS", block_rows)
    candidates_df = tree.candidates(queries_df, probes_df, 5, excluded_df)
    assert_rows(search._rank_candidates(candidates_df, 5), expected)
    assert (candidates_df.count() == 5 * 600) == (block_rows > 600)


def test_relisted_pairs_with_multilevel_tree(spark, shop_dir, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 4)
    monkeypatch.setattr(cells, "FANOUT", 8)
    exact_df = queries.relisted_item_pairs_approx(spark, shop_dir, exact=True)
    assert_matches_sql(exact_df, sql.RELISTED_PAIRS, shop_dir)
    assert (
        queries.relisted_item_pairs_approx(spark, shop_dir).count()
        >= 0.9 * exact_df.count()
        > 0
    )


def test_full_recall_search_does_not_replicate_queries_per_cell(
    spark, shop_dir, monkeypatch
):
    best_in_cells = search._best_in_cells
    last_queries = []

    def spy_best_in_cells(queries_df, *args):
        last_queries[:] = [queries_df]
        return best_in_cells(queries_df, *args)

    monkeypatch.setattr(search, "_best_in_cells", spy_best_in_cells)
    assert similar_items_recall(spark, shop_dir, recall=1.0) == 1
    assert last_queries[0].count() == len(BruteForceChecker(shop_dir).items)


def test_user_matches_recall(spark, any_dir):
    matches = group_by_query(queries.user_item_matches_approx(spark, any_dir))
    checker = BruteForceChecker(any_dir)
    vectors_by_user = defaultdict(dict)
    for row in read_rows(any_dir, "user_vectors"):
        vectors_by_user[row["namespace"]][row["id"]] = row["embedding"]
    for user, user_vectors in vectors_by_user.items():
        if (taste_vector := np.mean(list(user_vectors.values()), axis=0)).any():
            allowed = [item["id"] not in user_vectors for item in checker.items]
            checker.check(matches.pop(user, []), taste_vector, allowed)
    assert not matches
    assert checker.recall() >= 0.9


def test_user_matches_skip_owned_duplicates_and_return_next_best(spark, tmp_path):
    points = [f"p{n:02d}" for n in range(60)]
    owned = {"few": points[:2], "many": points[:35]}
    folder = write_tables(
        tmp_path,
        item_vectors=[vector("top", point, embedding(1)) for point in points],
        user_vectors=[
            vector(user, point, embedding(1)) for user in owned for point in owned[user]
        ],
    )
    assert_rows(
        queries.user_item_matches_approx(spark, folder).select("user_id", "point_id"),
        [
            (user, point)
            for user, ids in owned.items()
            for point in points[len(ids) :][:10]
        ],
    )


def test_search_matches_recall(spark, any_dir):
    matches = group_by_query(queries.search_item_matches_approx(spark, any_dir))
    checker = BruteForceChecker(any_dir)
    texts = {row["text"] for row in read_rows(any_dir, "search_queries")}
    for text, n_words, query_vector in to_sorted_rows(
        run_sql(QUERY_TEXT_EMBEDDINGS, any_dir)
    ):
        if text in texts and n_words > 3 and any(query_vector):
            checker.check(matches.pop(text), query_vector, [True] * len(checker.items))
    assert not matches
    assert checker.recall() >= 0.9
