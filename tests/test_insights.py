import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
import pytest
from pyspark.sql import functions as F

from tastesync.insights import queries, sql
from tastesync.insights.sketches import heavy_values
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    to_sorted_rows,
    run_sql,
)
from tests.support.tables import embedding, interaction, read_rows, vector, write_tables


@parametrize_by_job(
    (queries.user_taste_vectors, sql.TASTES),
    (queries.collection_backtest, sql.BACKTESTED_TASTES),
    (queries.user_category_affinity, sql.CATEGORY_AFFINITY),
    (queries.user_taste_drift, sql.WEEKLY_DRIFT),
    (queries.search_click_attribution, sql.ATTRIBUTED_CLICKS),
    (queries.next_item_transitions, sql.NEXT_ITEMS),
    (queries.item_identity_groups, sql.IDENTITY_GROUPS),
    (queries.item_graph_rank, sql.ITEM_PAGE_RANK),
    (queries.missing_vector_propagation, sql.ESTIMATED_POINTS),
)
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(job(spark, any_dir), sql, any_dir)


def test_page_rank_with_odd_iteration_count(spark, awkward_dir):
    three_step_sql = sql.ITEM_PAGE_RANK.replace("step = 10", "step = 3")
    assert_matches_sql(
        queries.item_graph_rank(spark, awkward_dir, 3), three_step_sql, awkward_dir
    )


def reference_farthest_first(data_dir):
    points_by_user = defaultdict(dict)
    for row in sorted(read_rows(data_dir, "user_vectors"), key=lambda row: row["id"]):
        points_by_user[row["namespace"]][row["id"]] = row["embedding"]
    for user, points in points_by_user.items():
        centers, sq_dists = {}, {point_id: [] for point_id in points}
        while len(centers) < min(5, len(points)):
            min_sq_dists = {
                p: min(sq_dists[p], default=0) for p in points if p not in centers
            }
            farthest = max(min_sq_dists, key=min_sq_dists.get)
            centers[farthest] = math.sqrt(min_sq_dists[farthest]) if centers else None
            for point_id, values in points.items():
                sq_dists[point_id].append(
                    sum((a - b) ** 2 for a, b in zip(values, points[farthest]))
                )
        cluster_sizes = Counter(dists.index(min(dists)) for dists in sq_dists.values())
        yield from (
            (user, n + 1, *center, cluster_sizes[n])
            for n, center in enumerate(centers.items())
        )


def test_representatives_match_brute_force(spark, any_dir):
    assert_rows(
        queries.user_representative_vectors(spark, any_dir),
        reference_farthest_first(any_dir),
    )


def test_representatives_match_brute_force_with_skewed_user(spark, tmp_path):
    rows = [
        vector(f"u{n % 3 and n % 40}", f"p{n}", embedding(n % 7, n % 11))
        for n in range(600)
    ]
    data_dir = write_tables(tmp_path, user_vectors=rows)
    assert_rows(
        queries.user_representative_vectors(spark, data_dir),
        reference_farthest_first(data_dir),
    )


def test_transitions_attribution_and_tastes_match_hand_computed_values(spark, tmp_path):
    def at_minute(minutes):
        return datetime(2025, 2, 1) + timedelta(minutes=minutes)

    clicks = [("a", 0), ("b", 30), ("b", 30), ("c", 61), ("a", 62), ("b", 63)]
    data_dir = write_tables(
        tmp_path,
        click_out=[
            interaction("u", item, created=at_minute(minute)) for item, minute in clicks
        ],
        search_queries=[
            dict(id=f"q{m}", user_id="u", created_at=at_minute(m)) for m in (0, 63, 99)
        ],
        user_vectors=[
            vector("u", "a", embedding(3)),
            vector("u", "b", embedding(-1), query_id=""),
        ],
    )
    assert_rows(
        queries.next_item_transitions(spark, data_dir),
        [("a", 1, "b", 1, 2), ("c", 1, "a", 1, 1)],
    )
    assert_rows(
        queries.search_click_attribution(spark, data_dir),
        [("u", "q0", 2, 2, "a"), ("u", "q63", 1, 1, "b"), ("u", "q99", 0, 0, None)],
    )
    assert_rows(
        queries.user_taste_vectors(spark, data_dir), [("u", 2, 1, embedding(1), 0.5)]
    )


def test_backtest_matches_hand_computed_values(spark, tmp_path):
    embeddings = {
        "held": embedding(1),
        "like": embedding(3, 4),
        "unlike": embedding(-1),
    }
    data_dir = write_tables(
        tmp_path,
        item_vectors=[
            vector("top", point_id, values) for point_id, values in embeddings.items()
        ],
        user_vectors=[vector("u", "held", embedding(2))],
        saved=[
            interaction("u", "i", point_id)
            for point_id in ("held", "like", "like", "unknown")
        ],
    )
    assert_rows(queries.collection_backtest(spark, data_dir), [("u", 1, 0.6, 0.2)])


def test_taste_vectors_raise_on_dimension_mismatch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_vectors=[vector("u", "a", [1]), vector("v", "b", [1, 2])]
    )
    with pytest.raises(Exception, match="not every vector"):
        queries.user_taste_vectors(spark, data_dir).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_seen_filter_is_compact_and_has_no_false_negatives(
    spark, data_root, tmp_path, scale
):
    data_dir = str(data_root / scale)
    exact = to_sorted_rows(run_sql(sql.EXACT_SEEN_PAIRS, data_dir))
    approx = to_sorted_rows(queries.seen_filter_approx(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    confusion_matrix = Counter(
        (truth[2], predicted[2]) for truth, predicted in zip(exact, approx)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5

    rows = read_rows(data_dir, "ledger") + read_rows(data_dir, "serving")
    n_seen = len(
        {pair for row in rows if all(pair := (row["user_id"], row["item_id"]))}
    )
    n_bytes = sum(file.stat().st_size for file in (tmp_path / "seen_filter").iterdir())
    assert n_bytes <= 4 * n_seen + 1024


def test_reach_estimate_is_within_five_percent(spark, any_dir):
    exact = {
        row[:2]: row[2] for row in to_sorted_rows(run_sql(sql.EXACT_REACH, any_dir))
    }
    estimates = {
        row[:2]: row[2]
        for row in queries.category_reach_approx(spark, any_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, any_dir):
    estimates = {
        row[:2]: row for row in queries.heavy_keys_approx(spark, any_dir).collect()
    }
    for column, value, n_rows, n_total in to_sorted_rows(
        run_sql(sql.EXACT_KEY_COUNTS, any_dir)
    ):
        if estimate := estimates.pop((column, value), None):
            assert n_rows >= 0.004 * n_total
            assert abs(estimate.n_rows - n_rows) <= 0.001 * n_total
            assert estimate.n_total == n_total
        else:
            assert n_rows < 0.005 * n_total
    assert not estimates


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    key = (
        F.when(n % 200 == 0, "heavy")
        .when(n % 260 == 1, "light")
        .otherwise(n.cast("string"))
    )
    [heavy_hitter] = heavy_values(
        spark.range(600_000).select(key.alias("k")), ["k"], 0.0045
    ).collect()
    assert heavy_hitter.key_value == "heavy"
    assert abs(heavy_hitter.n_rows - 3000) <= 600
