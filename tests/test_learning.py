from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastesync.learning import factors, queries
from tastesync.learning.queries import LOG_CUTOFF
from tastesync.learning.ranking import rank_unseen_items
from tastesync.operators.metrics import ObservedMetrics
from tests.support.compare import assert_rows, to_sorted_rows
from tests.support.tables import embedding, read_rows, vector, write_tables


def lookup_embeddings(result, data_dir):
    stored = {
        (v["namespace"], v["id"]): v["embedding"]
        for v in read_rows(data_dir, "item_vectors")
    }
    return np.array([stored[key] for key in zip(result["namespace"], result["id"])])


def timed_pairs(data_dir, *table_names):
    rows = (row for name in table_names for row in read_rows(data_dir, name))
    triples = ((row["user_id"], row["item_id"], row["created_at"]) for row in rows)
    return [triple for triple in triples if all(triple)]


def test_style_clusters_converge_and_beat_namespace_baseline(spark, any_dir, tmp_path):
    styles = queries.item_style_clusters(spark, any_dir, str(tmp_path)).toPandas()
    assert len(styles) == sum(
        any(row["embedding"]) for row in read_rows(any_dir, "item_vectors")
    )
    assert styles.cluster_id.between(0, 31).all()
    points = lookup_embeddings(styles, any_dir)
    points = pd.DataFrame(points / np.linalg.norm(points, axis=1, keepdims=True))

    centroids = points.groupby(styles.cluster_id).mean()
    written = (
        spark.read.parquet(str(tmp_path / "style_means"))
        .orderBy("cluster_id")
        .collect()
    )
    np.testing.assert_allclose([row.mean for row in written], centroids, atol=1e-12)
    dist = np.linalg.norm(
        points.to_numpy() - centroids.loc[styles.cluster_id].to_numpy(), axis=1
    )
    np.testing.assert_allclose(styles.distance, dist, atol=1e-9)

    min_dist = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert np.mean(dist <= min_dist + 1e-9) >= 0.95
    namespace_residuals = points - points.groupby(styles.namespace).transform("mean")
    assert (dist**2).sum() <= (namespace_residuals.to_numpy() ** 2).sum()


def test_classifier_predicts_categories_of_held_out_vectors(spark, shop_dir):
    predicted = queries.category_classifier(spark, shop_dir).toPandas()
    labelled = predicted[predicted.namespace != ""]
    assert (labelled.predicted == labelled.namespace).mean() >= 0.85
    assert predicted.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    ("namespace", "expected"), [("top", ("top", 1.0)), ("", (None, None))]
)
def test_classifier_with_one_label_or_none(spark, tmp_path, namespace, expected):
    old = vector(namespace, "old", embedding(1), created_at=datetime(2025, 1, 1))
    data_dir = write_tables(
        tmp_path, item_vectors=[old, vector("shoe", "new", embedding())]
    )
    predicted = queries.category_classifier(spark, data_dir).where("id = 'new'")
    assert_rows(predicted, [("shoe", "new", *expected)])


def test_embedding_reduction_matches_svd(spark, any_dir, tmp_path):
    reduced = queries.embedding_reduction(spark, any_dir, str(tmp_path)).toPandas()
    points = lookup_embeddings(reduced, any_dir)
    assert len(points) == len(read_rows(any_dir, "item_vectors"))
    centred = points - points.mean(axis=0)
    coordinates = centred @ np.linalg.svd(centred, full_matrices=False).Vh.T
    retained = coordinates[:, :16]
    residual = coordinates[:, 16:]
    np.testing.assert_allclose(
        np.abs(np.stack(reduced.reduced)), np.abs(retained), atol=1e-8
    )
    np.testing.assert_allclose(
        reduced.kept_length, np.linalg.norm(retained, axis=1), atol=1e-8
    )
    np.testing.assert_allclose(
        reduced.lost_length, np.linalg.norm(residual, axis=1), atol=1e-8
    )

    written = (
        spark.read.parquet(str(tmp_path / "projection")).orderBy("component").collect()
    )
    mean, *components = (row["values"] for row in written)
    projected = (points - mean) @ np.transpose(components)
    np.testing.assert_allclose(projected, np.stack(reduced.reduced), atol=1e-9)


def test_save_propensity_ranks_held_out_saves_without_leakage(
    spark, shop_dir, tmp_path
):
    result = queries.save_propensity(spark, shop_dir)
    scores = result.toPandas()
    pairs = list(zip(scores.user_id, scores.item_id))
    clicks = timed_pairs(shop_dir, "click_out")
    train_pairs = {click[:2] for click in clicks if click[2] < LOG_CUTOFF}
    assert sorted(pairs) == sorted({click[:2] for click in clicks} - train_pairs)
    assert scores.score.between(0, 1).all()

    saves = {save[:2] for save in timed_pairs(shop_dir, "saved")}
    is_saved = np.array([pair in saves for pair in pairs])
    auc = (scores.score.rank()[is_saved].mean() - (is_saved.sum() + 1) / 2) / (
        ~is_saved
    ).sum()
    assert auc >= 0.65

    tables = {
        name: read_rows(shop_dir, name)
        for name in ("click_out", "saved", "item_catalog")
    }
    tables["saved"] = [
        s for s in tables["saved"] if (s["created_at"] or LOG_CUTOFF) < LOG_CUTOFF
    ]
    assert_rows(
        queries.save_propensity(spark, write_tables(tmp_path, **tables)),
        to_sorted_rows(result),
    )


def test_factors_do_not_depend_on_how_a_skewed_user_is_split(spark, monkeypatch):
    pairs = {(f"u{n % 3 and n % 50}", f"i{n * 7 % 101}") for n in range(300)}
    pairs = spark.createDataFrame(sorted(pairs), "user_id string, item_id string")
    baseline = [
        to_sorted_rows(factor_df)
        for factor_df in factors.factorize(pairs, iterations=1)
    ]
    monkeypatch.setattr(factors, "PAIRS_PER_PART", 2)
    for factor_df, expected in zip(factors.factorize(pairs, iterations=1), baseline):
        assert_rows(factor_df, expected)


def test_item_ranking_is_complete_and_beats_popularity_baseline(spark, shop_dir):
    interactions = timed_pairs(shop_dir, "click_out", "saved")
    train_pairs = {
        (user, item) for user, item, time in interactions if time < LOG_CUTOFF
    }
    test_pairs = {
        (user, item) for user, item, time in interactions if time >= LOG_CUTOFF
    }
    ranking = queries.collaborative_item_ranking(spark, shop_dir)

    rows_by_user = defaultdict(list)
    for row in sorted(ranking.collect()):
        rows_by_user[row.user_id].append(row)
    assert rows_by_user.keys() == {user for user, _ in train_pairs}
    for rows in rows_by_user.values():
        assert [row.item_rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    ranked = {
        (user, row.item_id) for user, rows in rows_by_user.items() for row in rows
    }
    assert len(ranked - train_pairs) == 10 * len(rows_by_user)

    users_per_item = Counter(item for _, item in train_pairs)
    popular = sorted(users_per_item, key=lambda item: (-users_per_item[item], item))
    baseline = set()
    for user in rows_by_user:
        baseline.update(
            [(user, item) for item in popular if (user, item) not in train_pairs][:10]
        )
    assert len(ranked & test_pairs) >= len(baseline & test_pairs)
    assert len({item for _, item in ranked}) >= 2 * len({item for _, item in baseline})


def test_approximate_item_ranking_reaches_90_percent_recall(spark, shop_dir):
    approximate, exact = (
        {(row.user_id, row.item_id) for row in ranking.collect()}
        for ranking in (
            queries.collaborative_item_ranking(spark, shop_dir),
            queries.collaborative_item_ranking(spark, shop_dir, recall=1.0),
        )
    )
    assert len(approximate & exact) >= 0.9 * len(exact)


def test_ranking_returns_all_unseen_items_when_fewer_than_k(spark):
    pairs = [("all", "a"), ("all", "b"), ("all", "c"), ("one", "a")]
    ranking = rank_unseen_items(
        spark.createDataFrame(pairs, "user_id string, item_id string"), 10
    )
    assert_rows(ranking.select("user_id", "item_id"), [("one", "b"), ("one", "c")])


@pytest.mark.parametrize(
    "job",
    [
        queries.item_style_clusters,
        queries.embedding_reduction,
        queries.save_propensity,
        queries.collaborative_item_ranking,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [queries.save_propensity, queries.category_classifier, queries.item_style_clusters],
)
def test_models_score_in_a_session_with_observed_metrics(spark, data_root, job):
    ObservedMetrics(spark.range(3), n_rows=F.count("*")).rows.collect()
    assert job(spark, str(data_root / "sf0.001")).collect()
