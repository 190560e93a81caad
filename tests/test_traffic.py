"""How much the jobs move and hold for each row of their input."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime, timedelta
from hashlib import md5
from uuid import UUID

import numpy as np
import pandas as pd
import pytest

from tastesync.encoders import token_table
from tastesync.functions.keys import pack_id, unpack_id
from tastesync.insights import representatives
from tastesync.learning.factors import factorize
from tastesync.maintenance import queries as maintenance
from tastesync.plans.interactions import read_interaction_log, filter_unprocessed_log
from tastesync.retrieval import cells, matches, search
from tastesync.sources import vector_store
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY, USER_VECTORS, VECTOR_KEY
from tastesync.sources.shards import ShardedVectors
from tastesync.streaming import queries as streaming
from tastesync.streaming import visits
from tastesync.sync import queries as sync
from tastesync.sync import readback
from tastesync.sync.sinks import Sinks
from tests.support.compare import assert_rows, to_sorted_rows
from tests.support.tables import (
    DIMENSION,
    embedding,
    interaction,
    ppm,
    vector,
    write_tables,
)
from tests.support.traffic import shuffled

N_ITEMS = 400
N_PAIRS = 4000


def name(*parts) -> str:
    return md5(repr(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """A made-up shop in which 200 users click 20 items each, over four days."""
    values = np.random.default_rng(0).normal(size=(N_ITEMS, DIMENSION))
    first, clicks = datetime(2025, 2, 13), []
    for n in range(N_PAIRS):
        item = n * 7 % N_ITEMS
        time = first + timedelta(seconds=80 * n)
        clicks.append(interaction(name("user", n // 20), f"i{item}", name(item), time))
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        click_out=clicks,
        item_catalog=[dict(id=f"i{n}", category_type="top") for n in range(N_ITEMS)],
        item_vectors=[
            vector("top", name(n), v, listing_id=f"L{n}") for n, v in enumerate(values)
        ],
    )


@pytest.fixture
def measured(spark, tmp_path):
    return shuffled(spark, tmp_path / "log")


def test_a_wide_search_takes_no_row_per_leaf(spark, measured, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 4)
    points = np.random.default_rng(0).normal(size=(1000, 8))
    rows = pd.DataFrame(dict(scope="", item=range(1000), vector=points.tolist()))
    items = spark.createDataFrame(rows)
    tree = cells.CellTree.build(items)
    with measured as traffic:
        assert (
            tree.nearest_cells(items.withColumnRenamed("item", "query"), 50).count()
            == 50_000
        )
    assert len(tree.levels) == 2
    assert traffic.rows / 1000 < 5


def test_a_search_over_several_regions_keeps_its_recall(spark, monkeypatch):
    for setting, value in dict(CELL_ROWS=4, FANOUT=8, REGION_LEAVES=40).items():
        monkeypatch.setattr(cells, setting, value)
    points = np.random.default_rng(0).normal(size=(600, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = pd.DataFrame(dict(scope="", item=range(600), vector=points.tolist()))
    items = spark.createDataFrame(rows)
    found = search.approximate_matches(
        items.withColumnRenamed("item", "query"), items, 5, 0.95
    )
    fifth_best, found = np.sort(points @ points.T)[:, -5], found.collect()
    assert len({(row.query, row.item) for row in found}) == len(found) == 3000
    assert np.mean([row.cosine >= fifth_best[row.query] - 1e-9 for row in found]) >= 0.9


def test_sessions_shuffle_each_event_a_few_times(spark, shop, measured):
    with measured as traffic:
        assert (
            len(streaming.stream_user_sessions(spark, shop, deliveries=1).collect())
            == 200
        )
    assert traffic.rows / N_PAIRS < 5


def test_busy_users_get_the_same_sessions_by_time_slots(
    spark, awkward_dir, monkeypatch
):
    events = read_interaction_log(Inputs(spark, awkward_dir)).dropna(
        subset=["user_id", "created_at"]
    )
    expected = to_sorted_rows(visits.sessionize(events, visits.SESSION_GAP))
    sizes = sorted(size for _, size in events.groupBy("user_id").count().collect())
    monkeypatch.setattr(visits, "MOST_EVENTS_IN_ORDER", sizes[0])
    assert sizes[0] < sizes[-1]
    assert_rows(visits.sessionize(events, visits.SESSION_GAP), expected)


def test_user_matches_shuffle_few_rows_per_user(spark, shop, measured, monkeypatch):
    monkeypatch.setattr(cells, "CELL_ROWS", 2)
    items = Inputs(spark, shop)["item_vectors"]
    users = items.withColumn("namespace", items.id).to(USER_VECTORS)
    with measured as traffic:
        found = matches.items_for_users(users, items, 3, 0.95)
        assert found.where("user_id != point_id").count() == 3 * N_ITEMS
    assert traffic.rows / N_ITEMS < 400


def test_a_query_travels_to_a_few_packs_however_many_cells_it_searches(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_ROWS", 2)
    points = np.random.default_rng(0).normal(size=(1500, 32))
    rows = dict(scope="", item=range(1500), vector=points.tolist(), tag=range(1500))
    items = spark.createDataFrame(pd.DataFrame(rows))
    asking = items.selectExpr("scope", "item AS query", "vector", "array(tag) AS skip")
    excluded = items.selectExpr(
        "item AS query", "explode(sequence(item % 50, 1499, 50)) AS tag"
    )
    best_in_leaves = cells.tiles.best_in_leaves
    n_visits = []

    def counting(travelling, *more):
        n_visits.append(travelling.count())
        return best_in_leaves(travelling, *more)

    monkeypatch.setattr(cells.tiles, "best_in_leaves", counting)
    monkeypatch.setattr(search, "_width_for", lambda *_: 100)
    found = search.approximate_matches(asking, items, 3, 0.9, excluded)
    assert sum(n_visits) <= 6 * 1500

    tree = cells.CellTree.build(items)
    apart = search._best_in_cells(
        tree.nearest_cells(asking, 100), tree.items, 3, excluded
    )
    assert_rows(found, to_sorted_rows(apart))
    assert found.where("item % 50 = query % 50").isEmpty()


def test_factorizing_ships_no_equations_for_ordinary_keys(spark, shop, measured):
    pairs = Inputs(spark, shop)["click_out"].select(*USER_ITEM_KEY)
    with measured as traffic:
        assert [side.count() for side in factorize(pairs, iterations=2)] == [
            200,
            N_ITEMS,
        ]
    assert traffic.bytes / N_PAIRS < 300


def test_the_item_stream_ranks_only_rival_interactions(spark, shop, measured):
    with measured as traffic:
        published = streaming.stream_sync_item_vectors(spark, shop, deliveries=1)
        assert len(published.collect()) == N_PAIRS
    assert traffic.bytes / N_PAIRS < 600


def test_a_delta_run_does_not_shuffle_pairs_that_never_waited(spark, shop, measured):
    with measured as traffic:
        changes = sync.sync_delta_waitlist(
            spark, shop, earlier_runs=[datetime(2025, 2, 16)]
        )
        assert changes.where("state = 'published'").count() == N_PAIRS
    assert traffic.bytes / N_PAIRS < 800


def test_thinning_shuffles_no_vector_that_has_few_copies(spark, shop, measured):
    items = Inputs(spark, shop)["item_vectors"].select(*VECTOR_KEY, "embedding", "id")
    with measured as traffic:
        kept = matches.prune_duplicates_for_single_skip(
            items.toDF("scope", "item", "vector", "tag"), 10
        )
        assert len(kept.collect()) == N_ITEMS
    assert traffic.bytes / N_ITEMS < 50


def test_a_fetch_from_shards_shuffles_each_vector_once(spark, shop, measured, tmp_path):
    vectors = Inputs(spark, shop)["item_vectors"]
    shards = ShardedVectors(spark, f"{tmp_path}/v", 2)
    shards.add(vectors)
    with measured as traffic:
        assert_rows(shards.fetch(vectors.select(*VECTOR_KEY)), to_sorted_rows(vectors))
    assert traffic.bytes / N_ITEMS < 450


@pytest.mark.parametrize("most_users", [10_000, 1])
def test_reading_back_shuffles_each_sink_once(
    spark, shop, measured, monkeypatch, most_users
):
    monkeypatch.setattr(readback, "MOST_USERS_TOGETHER", most_users)
    published = sync.sync_first_run(spark, shop)
    sources = dict(
        Inputs(spark, shop)["item_vectors"].select("id", "embedding").collect()
    )
    with measured as traffic:
        rows = published.collect()
    assert len({row[:2] for row in rows}) == len(rows) == N_PAIRS
    assert all(row.embedding == sources[row.point_id] for row in rows)
    assert traffic.rows <= 3 * N_PAIRS


def test_repeated_syncs_test_both_sinks_in_one_shuffle(spark, shop, measured):
    with measured as traffic:
        assert (
            sync.sync_late_arrivals(spark, shop).where("run_no = 2").count() == N_PAIRS
        )
    assert traffic.bytes / N_PAIRS < 520


def test_a_rescan_moves_ids_in_less_than_their_text(spark, measured, tmp_path):
    rows = [
        (str(UUID(name("user", n))), f"i{n}", str(UUID(name(n))))
        for n in range(N_PAIRS)
    ]
    folder = write_tables(
        tmp_path / "tables", click_out=[interaction(*row) for row in rows]
    )
    log = read_interaction_log(Inputs(spark, folder))
    done = log.where("item_id != 'i0'")
    with measured as traffic:
        pairs, _ = filter_unprocessed_log(log, done, done)
    found = pairs.select(*USER_ITEM_KEY, "point_id", "interaction_type", "in_serving")
    assert_rows(found, [(*rows[0], "click_out", False)])
    assert traffic.bytes / N_PAIRS < 6 * 36


def test_packing_keeps_every_kind_of_id_and_confuses_none(spark):
    uuid = str(UUID(name(0)))
    near_misses = [
        uuid.upper(),
        f"{uuid}\n",
        f" {uuid}",
        uuid[:-1],
        name(0),
        uuid[:-1] + "g",
    ]
    ids = [
        None,
        "",
        "\x01",
        "17",
        "é",
        "a" * 16,
        str(UUID(bytes=b"a" * 16)),
        uuid,
        *near_misses,
    ]
    ids += [
        "a" * length + "\x00" * zeros
        for length in (0, 14, 15, 16, 17)
        for zeros in (1, 2)
    ]
    rows = spark.createDataFrame([(one,) for one in ids], "id string")
    packed = rows.withColumn("packed", pack_id("id"))
    assert_rows(packed.select("id", unpack_id("packed")), [(one, one) for one in ids])
    assert packed.select("packed").distinct().count() == len(ids)


def test_the_keys_of_an_upserted_sink_are_read_without_a_merge(
    spark, shop, measured, tmp_path
):
    clicks = Inputs(spark, shop)["click_out"].select(*USER_ITEM_KEY, "point_id")
    sinks = Sinks.at(spark, f"{tmp_path}/sinks", serving=clicks.where("item_id < 'i3'"))
    sinks.serving.upsert(clicks.where("item_id > 'i2'"))
    with measured as traffic:
        keys = sinks.keys("serving", USER_ITEM_KEY).select(*USER_ITEM_KEY).collect()
    assert set(keys) == set(clicks.select(*USER_ITEM_KEY).collect())
    assert traffic.rows == 0


def accepting_store():
    return nullcontext(lambda namespace, vectors: None)


def test_an_upload_shuffles_the_vectors_of_ordinary_users_once(spark, shop, measured):
    vectors = Inputs(spark, shop)["item_vectors"]
    with measured as traffic:
        calls = vector_store.upload_vectors(vectors, accepting_store, call_size=150)
    assert_rows(calls.select("call_no", "n_vectors"), [(0, 150), (1, 150), (2, 100)])
    assert traffic.bytes / N_ITEMS < 450


def test_large_and_small_namespaces_are_cut_alike(spark, shop):
    large = Inputs(spark, shop)["item_vectors"]
    small = large.where(large.id.isin([name(n) for n in range(3)])).replace(
        "top", "few"
    )
    calls = vector_store.upload_vectors(
        large.union(small), accepting_store, call_size=2
    )
    expected = [
        ("few", 0, 2),
        ("few", 1, 1),
        *(("top", n, 2) for n in range(N_ITEMS // 2)),
    ]
    assert_rows(calls.select("namespace", "call_no", "n_vectors"), expected)


def test_a_sync_with_hosted_stores_shuffles_each_pair_a_few_times(
    spark, shop, measured
):
    def find(namespace, ids):
        return [
            vector(namespace, point, embedding(1), listing_id=point) for point in ids
        ]

    with measured as traffic:
        users = sync.sync_hosted_store(spark, shop, find, accepting_store)
    assert_rows(users.select("n_inserted"), [(20,)] * 200)
    assert traffic.bytes / N_PAIRS < 550


def test_a_sync_ranks_only_the_pairs_that_have_rivals(spark, shop, measured):
    with measured as traffic:
        published = sync.sync_item_vectors(spark, shop)
    assert published.count() == N_PAIRS
    assert traffic.bytes / N_PAIRS < 350


def test_a_repair_does_not_shuffle_the_logs_again_for_each_sink(
    spark, measured, tmp_path
):
    folder = write_tables(
        tmp_path / "tables",
        click_out=[interaction(f"u{n}", "right", "p") for n in range(N_PAIRS)],
        user_vectors=[vector("u0", "p", embedding(1), item_id="wrong")],
        ledger=[dict(user_id="u1", id="p", item_id="wrong")],
        serving=[dict(user_id="u2", point_id="p", item_id="wrong")],
    )
    with measured as traffic:
        changed = maintenance.mixed_up_vector_repair(spark, folder)
    assert_rows(
        changed.select("user_id", "item_id"), [(f"u{n}", "right") for n in range(3)]
    )
    assert traffic.rows / N_PAIRS < 3


def test_representatives_take_one_shuffle_of_the_vectors(spark, shop, measured):
    with measured as traffic:
        picks = representatives.representative_vectors(
            Inputs(spark, shop)["item_vectors"], 5
        )
        assert sum(pick.n_members for pick in picks.collect()) == N_ITEMS
    assert traffic.rows / N_ITEMS < 1.5


def test_large_collections_get_the_same_representatives(
    spark, awkward_dir, monkeypatch
):
    vectors = Inputs(spark, awkward_dir)["user_vectors"]
    expected = to_sorted_rows(representatives.representative_vectors(vectors, 3))
    monkeypatch.setattr(representatives, "MOST_VECTORS_TOGETHER", 1)
    assert_rows(representatives.representative_vectors(vectors, 3), expected)


def test_small_images_do_not_pile_up_in_a_worker(spark, edge_dir, monkeypatch):
    def batch_sizes(images, palette):
        return np.full((len(images), 1), len(images))

    monkeypatch.setattr(token_table, "_mean_colour_weights", batch_sizes)
    content = f"X'{ppm(4, 4, bytes(48)).hex()}' AS content"
    images = spark.range(100_000, numPartitions=1).selectExpr("id", content)
    encoder = token_table.TokenTableEncoder(Inputs(spark, edge_dir)["encoder_weights"])
    sizes = encoder.embed_images(images).selectExpr(
        "count(embedding)", "max(embedding[0])"
    )
    n_images, most_at_once = sizes.first()
    assert n_images == 100_000
    assert most_at_once <= 20_000


def test_an_indexed_sync_shuffles_each_pair_a_few_times(spark, shop, measured):
    with measured as traffic:
        assert sync.backlog_after_indexed_sync(spark, shop).collect() == []
    assert traffic.bytes / N_PAIRS < 700


def test_an_indexed_sync_sends_each_key_straight_to_its_bucket(
    spark, shop, measured, tmp_path
):
    log = read_interaction_log(Inputs(spark, shop))
    sinks = Sinks.at(
        spark, f"{tmp_path}/sinks", serving=log.select(*USER_ITEM_KEY, "point_id")
    )
    with measured as traffic:
        served = replace(sinks, key_buckets=2).keys("serving", USER_ITEM_KEY)
        pairs, _ = filter_unprocessed_log(log, served, served)
    assert pairs.isEmpty()
    assert traffic.rows <= 3 * N_PAIRS
