from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tastesync.encoders.base import ModelEncoder
from tastesync.sources import schemas
from tastesync.sources.images import table_fetcher
from tastesync.sources.inputs import Inputs, Source
from tastesync.streaming import queries, sql, sync
from tastesync.streaming.activity import CategoryActivity, TrendingItems
from tastesync.streaming.latest import UserTastes, VectorWaits
from tastesync.streaming.sync import ItemSync, PhotoSearchSync
from tastesync.streaming.visits import SaveAttribution, UserSessions
from tastesync.sync.sinks import Sinks
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    to_sorted_rows,
)
from tests.support.doubles import FailingTable, LengthModel, SinkDown, unreadable
from tests.support.tables import (
    embedding,
    interaction,
    ppm,
    read_rows,
    vector,
    write_tables,
)

NOON = datetime(2025, 2, 3, 12)
MINUTES_PER_DAY = 24 * 60


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows as new input files, then run the job from its checkpoint until it catches up."""

    def run(job, **rows_by_table):
        landing = Inputs(spark, str(tmp_path / "landing"))
        for name in job.streamed:
            folder = Path(landing.source(name).location)
            folder.mkdir(parents=True, exist_ok=True)
            if name in rows_by_table:
                table = pa.Table.from_pylist(
                    rows_by_table[name], to_arrow_schema(schemas.INPUT_SCHEMAS[name])
                )
                pq.write_table(table, folder / f"{uuid4().hex}.parquet")
        job.start(
            {name: landing.stream(name) for name in job.streamed}
        ).awaitTermination()

    return run


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@parametrize_by_job(
    (queries.stream_sync_item_vectors, sql.PAIRS_PUBLISHED_ON_ARRIVAL),
    (queries.stream_photo_search_vectors, sql.PHOTO_SEARCH_VECTORS),
    (queries.stream_vector_wait, sql.VECTOR_WAIT_TIMES),
    (queries.stream_distinct_interactions, sql.COUNTED_INTERACTIONS),
    (queries.stream_latest_queries, sql.LATEST_SEARCHES),
    (queries.stream_user_taste, sql.SAVED_TASTE_VECTORS),
    (queries.stream_category_activity, sql.HOURLY_CATEGORY_ACTIVITY),
    (queries.stream_trending_items, sql.TRENDING_ITEMS),
    (queries.stream_user_sessions, sql.SESSIONS),
    (queries.stream_click_then_save, sql.SAVES_WITH_CLICKS),
)
def test_replay_with_restarts_matches_sql(spark, awkward_dir, state, job, sql):
    assert_matches_sql(job(spark, awkward_dir, state, deliveries=3), sql, awkward_dir)


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (CategoryActivity, sql.HOURLY_CATEGORY_ACTIVITY),
        (UserSessions, sql.SESSIONS),
        (SaveAttribution, sql.SAVES_WITH_CLICKS),
        (TrendingItems, sql.TRENDING_ITEMS),
    ],
    ids=["activity", "sessions", "saves", "trends"],
)
def test_out_of_order_files_and_stalled_source_do_not_affect_results(
    spark, awkward_dir, deliver, state, job_class, sql
):
    job = job_class(Inputs(spark, awkward_dir), state)
    clicks, saves = (
        sorted(
            read_rows(awkward_dir, log),
            key=lambda row: row["received_at"],
            reverse=True,
        )
        for log in ("click_out", "saved")
    )
    deliver(job, click_out=clicks[:150])
    deliver(job, click_out=clicks[140:300], saved=saves[:20])
    deliver(job, click_out=clicks[300:], saved=saves[20:])
    assert_matches_sql(job.result(), sql, awkward_dir)


def test_retried_batch_counts_events_once(spark, deliver, state):
    class FailsBeforeRevise(UserSessions):
        def revise(self, events, label):
            raise SinkDown

    inputs = Inputs(spark, None)
    click = interaction("u", "a", created=NOON)
    with pytest.raises(StreamingQueryException, match="SinkDown"):
        deliver(FailsBeforeRevise(inputs, state), click_out=[click])
    deliver(job := UserSessions(inputs, state), click_out=[click])
    assert_rows(job.result(), [("u", NOON, NOON, 1, 0, 1)])


def test_late_event_merges_sessions_and_too_late_event_is_quarantined(
    spark, deliver, state
):
    job = UserSessions(Inputs(spark, None), state)
    first_click = interaction("u", "a", created=at(0))
    deliver(job, click_out=[first_click, interaction("u", "b", created=at(60))])
    assert job.result().count() == 2

    late_save = interaction("u", "a", created=at(30), received=at(30 + 24 * 60))
    too_late_click = interaction("u", "c", created=at(10), received=at(11 + 24 * 60))
    deliver(
        job,
        click_out=[first_click | {"received_at": at(90)}, too_late_click],
        saved=[late_save],
    )
    assert_rows(job.result(), [("u", at(0), at(60), 2, 1, 2)])
    assert_rows(job.set_aside().read().select("item_id"), [("c",)])


def test_save_is_attributed_to_late_arriving_click(spark, deliver, state):
    job = SaveAttribution(Inputs(spark, None), state)
    deliver(job, saved=[interaction("u", "a", created=at(0))])
    assert_rows(job.result(), [("u", "a", at(0), None)])

    clicks = [interaction("u", "a", created=at(m), received=at(5)) for m in (-9, -2, 1)]
    deliver(
        job, click_out=clicks, saved=[interaction("u", "a", created=at(1 + 24 * 60))]
    )
    assert_rows(
        job.result(), [("u", "a", at(0), at(-2)), ("u", "a", at(1 + 24 * 60), at(1))]
    )


def test_future_event_time_does_not_drop_subsequent_rows(spark, deliver, state):
    job = TrendingItems(Inputs(spark, None), state)
    future_click = interaction(
        "u", "a", created=NOON + timedelta(days=300), received=NOON
    )
    deliver(job, click_out=[future_click, interaction("u", "b", created=NOON)])
    for user in ("v", "w"):
        deliver(
            job, click_out=[interaction(user, "b", created=NOON, received=at(24 * 60))]
        )
    assert_rows(job.result().select("item_id", "n_users"), [("a", 1), ("b", 3)] * 4)


def test_clicks_join_vectors_across_restarts_in_any_order(spark, deliver, state):
    job = VectorWaits(Inputs(spark, None), state)
    deliver(
        job,
        click_out=[interaction("u", "a", "p", at(5)), interaction("u", "b", "never")],
    )
    assert job.result().isEmpty()

    deliver(job, item_vectors=[vector("top", "p", embedding(1), created_at=at(90))])
    assert_rows(job.result(), [("u", "p", at(5), at(90), True)])

    preexisting_vector = vector("shoe", "p", embedding(1))
    deliver(
        job,
        click_out=[interaction("u", "a", "p", at(1))],
        item_vectors=[preexisting_vector],
    )
    assert_rows(job.result(), [("u", "p", at(1), at(1), False)])


def test_batch_retry_after_write_is_idempotent(spark, edge_dir, deliver, state):
    class FailsAfterWrite(UserTastes):
        def apply(self, changes, label):
            super().apply(changes, label)
            raise SinkDown

    inputs = Inputs(spark, edge_dir)
    with pytest.raises(StreamingQueryException, match="SinkDown"):
        deliver(FailsAfterWrite(inputs, state), saved=[interaction("u", "a", "pa")])
    job = UserTastes(inputs, state)
    deliver(job, saved=[interaction("u", "a", "pa"), interaction("u", "c", "pc")])
    assert_rows(job.result(), [("u", 2, embedding(2, 1))])


def test_item_sync_recovers_from_sink_failure_and_retries_missing_vectors(
    spark, deliver, state, tmp_path
):
    catalog = [dict(id=item, category_type="top") for item in "abc"]
    listings = {"pa": "L1", "pb": "L1", "pb2": "L2", "pc": "L3"}
    vectors = [
        vector("top", point, embedding(1), listing_id=id)
        for point, id in listings.items()
    ]
    folder = tmp_path / "inputs"
    inputs = Inputs(
        spark, write_tables(folder, item_catalog=catalog, item_vectors=vectors[:3])
    )
    sinks = Sinks.at(spark, str(tmp_path / "sinks"))

    failing_sinks = replace(
        sinks, ledger=FailingTable(sinks.ledger, after_writing=True)
    )
    clicks = [interaction("u", item, f"p{item}", NOON) for item in "abc"] + [
        interaction("", "a")
    ]
    with pytest.raises(StreamingQueryException, match="SinkDown"):
        deliver(ItemSync(inputs, state, failing_sinks), click_out=clicks)

    # Item b was dropped as a duplicate of item a's listing and is not retried with a new point ID.
    write_tables(folder, item_catalog=catalog, item_vectors=vectors)
    job = ItemSync(inputs, state, sinks)
    deliver(job, saved=[interaction("u", "b", "pb2", at(9))])
    published = [("u", "a", "pa"), ("u", "c", "pc")]
    assert_rows(sinks.serving.read(), published)
    assert_rows(sinks.ledger.read().select("user_id", "item_id", "id"), published)
    assert_rows(
        sinks.user_vectors.read().select("namespace", "metadata.item_id", "id"),
        published,
    )
    assert_rows(sinks.rejects.read().select("reason"), [("missing_user_id",)])
    assert job.waiting().isEmpty()


def test_shared_point_keeps_lowest_item_id_across_batches(
    spark, deliver, state, tmp_path
):
    folder = write_tables(
        tmp_path / "inputs",
        item_catalog=[dict(id=item, category_type=item) for item in "abc"],
        item_vectors=[
            vector(c, "p", embedding(n), listing_id=c) for n, c in enumerate("abc", 1)
        ],
    )
    sinks = Sinks.at(spark, str(tmp_path / "sinks"))
    for minute, item in enumerate("bac"):
        click = interaction("u", item, "p", at(minute))
        deliver(ItemSync(Inputs(spark, folder), state, sinks), click_out=[click])
    stored_df = sinks.user_vectors.read().select("metadata.item_id", "embedding")
    assert_rows(stored_df, [("a", embedding(1))])
    assert sinks.serving.read().count() == 3


def test_photo_sync_rejects_failed_fetches_and_writes_ledger_last(
    spark, deliver, state, tmp_path
):
    photos = [dict(url="good", status=200, content=ppm(1, 1, b"abc"))]
    photos += [dict(url="denied", status=403)]
    inputs = Inputs(spark, write_tables(tmp_path / "inputs", image_files=photos))
    clients = table_fetcher(inputs["image_files"]), ModelEncoder(LengthModel)
    searches = [
        dict(id=url, user_id="u", image_url=url) for url in ("good", "denied", "gone")
    ]
    sinks = Sinks.at(spark, str(tmp_path / "sinks"))

    failing_sinks = replace(
        sinks, user_vectors=FailingTable(sinks.user_vectors, after_writing=False)
    )
    with pytest.raises(StreamingQueryException, match="SinkDown"):
        deliver(
            PhotoSearchSync(inputs, state, failing_sinks, *clients),
            search_queries=searches,
        )
    assert sinks.ledger.read().isEmpty()

    deliver(job := PhotoSearchSync(inputs, state, sinks, *clients))
    assert_rows(job.result(), [("u", "good", "good", embedding(14))])
    assert_rows(
        sinks.rejects.read().select("reason"), [("http_error",), ("unreachable",)]
    )


@pytest.mark.parametrize(
    ("job_class", "revised"),
    [
        (
            UserSessions,
            ("u", at(3 * MINUTES_PER_DAY - 10), at(3 * MINUTES_PER_DAY), 1, 1, 1),
        ),
        (
            SaveAttribution,
            ("u", "a", at(3 * MINUTES_PER_DAY), at(3 * MINUTES_PER_DAY - 10)),
        ),
    ],
)
def test_old_event_reads_only_adjacent_day_partitions(
    spark, deliver, state, job_class, revised
):
    job = job_class(Inputs(spark, None), state)
    deliver(
        job,
        saved=[
            interaction("u", "a", created=at(day * MINUTES_PER_DAY))
            for day in range(100)
        ],
    )
    adjacent_partitions = {
        f"day={(at(day * MINUTES_PER_DAY) - datetime(1970, 1, 1)).days}"
        for day in (2, 3, 4)
    }
    other_files = (
        path
        for path in Path(state).rglob("*.parquet")
        if path.parent.name not in adjacent_partitions
    )
    with unreadable(other_files) as n_files:
        deliver(
            job, click_out=[interaction("u", "a", created=at(3 * MINUTES_PER_DAY - 10))]
        )
    results = to_sorted_rows(job.result())
    assert n_files > 97 and len(results) == 100 and revised in results


def test_multi_day_session_is_merged_in_both_directions(spark, deliver, state):
    job = UserSessions(Inputs(spark, None), state)
    minutes = range(-7 * MINUTES_PER_DAY, 3 * MINUTES_PER_DAY + 1, 30)
    deliver(job, click_out=[interaction("u", "a", created=at(n)) for n in minutes if n])
    deliver(job, saved=[interaction("u", "b", created=at(0))])
    assert_rows(
        job.result(), [("u", at(minutes[0]), at(minutes[-1]), len(minutes) - 1, 1, 2)]
    )


def test_new_vector_reads_only_shard_with_matching_clicks(spark, deliver, state):
    job = VectorWaits(Inputs(spark, None), state, n_shards=16)
    deliver(job, click_out=[interaction("u", "a", f"p{n}", at(0)) for n in range(200)])
    shard_dir = (
        f"shard={spark.sql('SELECT pmod(xxhash64(:id), 16)', {'id': 'p7'}).first()[0]}"
    )
    other_files = (
        path for path in Path(state).rglob("*.parquet") if path.parent.name != shard_dir
    )
    with unreadable(other_files) as n_files:
        deliver(job, item_vectors=[vector("top", "p7", embedding(1), created_at=at(5))])
    assert n_files > 15
    assert_rows(job.result(), [("u", "p7", at(0), at(5), True)])


def test_backlog_is_not_read_when_catalog_and_vectors_are_unchanged(
    spark, deliver, state, edge_dir, tmp_path
):
    job = ItemSync(Inputs(spark, edge_dir), state, Sinks.at(spark, f"{tmp_path}/sinks"))
    deliver(job, click_out=[interaction("u", "uncatalogued", "px")])
    with unreadable(Path(state, "missed").rglob("*.parquet")) as n_files:
        deliver(job, click_out=[interaction("u", "a", "pa")])
    assert n_files
    assert_rows(job.result().select("item_id"), [("a",)])
    assert_rows(job.waiting().select("item_id"), [("uncatalogued",)])


def test_item_sync_reads_history_only_for_users_in_micro_batch(
    spark, deliver, state, edge_dir, tmp_path
):
    users = [f"u{n}" for n in range(100)]
    sinks = Sinks.at(spark, f"{tmp_path}/sinks")
    job = ItemSync(Inputs(spark, edge_dir), state, sinks, n_shards=16)
    deliver(job, click_out=[interaction(user, "a", "pa") for user in users])
    deliver(job, click_out=[interaction("u0", "a", "pa")])

    shard = spark.sql("SELECT pmod(xxhash64('u7'), 16)").first()[0]
    history_files = [
        path
        for table in (
            tmp_path / "sinks/ledger",
            tmp_path / "sinks/serving",
            Path(state, "decided"),
        )
        for path in (
            *table.glob("0000000001-*/*.parquet"),
            *table.glob("_by_*/**/*.parquet"),
        )
    ]
    # Item a was already processed, and item g shares its listing.
    clicks = [interaction("u7", item, f"p{item}") for item in "abg"]
    with unreadable(
        path for path in history_files if path.parent.name != f"shard={shard}"
    ) as n_files:
        deliver(job, click_out=clicks)
    assert n_files > 0.9 * len(history_files)
    assert_rows(
        sinks.serving.read(),
        [("u7", "b", "pb"), *((user, "a", "pa") for user in users)],
    )


def get_shard_dirs(spark, n_shards, *keys):
    shards_df = spark.sql(
        "SELECT pmod(xxhash64(col), ?) FROM explode(?)", [n_shards, list(keys)]
    )
    return {f"shard={shard}" for (shard,) in shards_df.collect()}


def test_new_catalog_rows_and_vectors_retry_only_matching_interactions(
    spark, deliver, state, tmp_path
):
    def write_input_batch(name, items, points):
        write_tables(
            tmp_path / "shop" / name,
            item_catalog=[dict(id=f"i{n}", category_type="top") for n in items],
            item_vectors=[
                vector("top", f"p{n}", embedding(n), listing_id=f"L{n}") for n in points
            ],
        )

    sinks = Sinks.at(spark, f"{tmp_path}/sinks")
    job = ItemSync(Inputs(spark, f"{tmp_path}/shop/*"), state, sinks, n_shards=16)
    write_input_batch("first", range(50), range(50, 100))
    deliver(job, click_out=[interaction("u", f"i{n}", f"p{n}") for n in range(100)])
    write_input_batch("second", [50], [0])
    deliver(job, click_out=[interaction("v", "i0", "p0")])

    affected_shards = get_shard_dirs(spark, 16, "i1", "p1", "i51", "p51")
    state_files = [
        *Path(state).glob("missed/0000000001-*/*.parquet"),
        *Path(state).glob("missed/_by_*/**/*.parquet"),
        *Path(state).glob("inputs/**/shard=*/*.parquet"),
    ]
    write_input_batch("third", [51], [1])
    with unreadable(
        path for path in state_files if path.parent.name not in affected_shards
    ) as n_files:
        deliver(job, click_out=[interaction("v", "i1", "p1")])
    assert n_files > 0.7 * len(state_files)
    published = {"u": (0, 1, 50, 51), "v": (0, 1)}
    expected = [(user, f"i{n}", f"p{n}") for user in published for n in published[user]]
    assert_rows(sinks.serving.read(), expected)
    assert job.waiting().count() == 96


def test_retried_batch_deduplicates_requeued_interactions_against_user_history(
    spark, deliver, state, tmp_path
):
    def fail(*_):
        raise SinkDown

    def set_catalog_items(*items):
        catalog_df = spark.sql(
            "SELECT explode(?) AS id, 'top' AS category_type", [list(items)]
        )
        catalog_df.createOrReplaceTempView("listed_items")

    vectors = [vector("top", f"p{item}", embedding(1), listing_id="L") for item in "ab"]
    folder = write_tables(tmp_path / "shop", item_vectors=vectors)
    inputs = Inputs(spark, folder, {"item_catalog": Source("listed_items", "table")})
    job = ItemSync(inputs, state, sinks := Sinks.at(spark, f"{tmp_path}/sinks"))
    set_catalog_items("a")
    deliver(job, click_out=[interaction("u", item, f"p{item}") for item in "ab"])

    set_catalog_items("a", "b")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sync, "_decide", fail)
        deliver(job, click_out=[interaction("v", "b", "pb")])
    deliver(job)
    assert_rows(sinks.serving.read(), [("u", "a", "pa"), ("v", "b", "pb")])
    assert job.waiting().isEmpty()
