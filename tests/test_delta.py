import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tastesync.cli import main
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.plans.interactions import read_interaction_log
from tastesync.sources.inputs import Inputs
from tastesync.sources.shards import ShardedTable
from tastesync.sync import queries, sql
from tastesync.sync.delta import DeltaSync
from tastesync.sync.jobs import sync_items
from tastesync.sync.publisher import Publisher, PublishingStopped
from tastesync.sync.sinks import SINK_NAMES, Sinks, find_rows_missing_ids, reject
from tests.support.compare import assert_matches_sql, assert_rows, to_sorted_rows
from tests.support.doubles import SinkDown, store_refusing_u1, unreadable
from tests.support.tables import embedding, interaction, vector, write_tables

RUN_TIME = datetime(2025, 3, 1)


@pytest.fixture
def sinks(spark, tmp_path):
    return Sinks.at(spark, f"{tmp_path}/sinks")


@pytest.fixture
def arrivals(spark, tmp_path_factory):
    def make_batch(**rows):
        inputs = Inputs(spark, write_tables(tmp_path_factory.mktemp("new"), **rows))
        return (
            read_interaction_log(inputs),
            inputs["item_catalog"],
            inputs["item_vectors"],
        )

    return make_batch


def listed(*item_ids):
    return [dict(id=item_id, category_type="top") for item_id in item_ids]


def make_listing_vectors(**listings):
    return [
        vector("top", point_id, embedding(1), listing_id=listing_id)
        for point_id, listing_id in listings.items()
    ]


def test_change_log_and_sinks_match_full_rescans(spark, awkward_dir, tmp_path):
    changes_df = queries.sync_delta_waitlist(spark, awkward_dir, f"{tmp_path}/delta")
    assert_matches_sql(changes_df, sql.STATE_CHANGES_BY_RESCAN, awkward_dir)

    inputs = Inputs(spark, awkward_dir)
    delta_sinks = Sinks.copied(inputs, f"{tmp_path}/delta", *SINK_NAMES)
    rescan_sinks = Sinks.copied(inputs, f"{tmp_path}/rescan", *SINK_NAMES)
    for cutoff in (*queries.EARLIER_RUN_TIMES, None):

        def filter_to_cutoff(df, time_col):
            return df.filter(
                F.isnull(time_col)
                | (F.col(time_col) < timestamp_ntz_lit(cutoff or datetime.max))
            )

        sync_items(
            filter_to_cutoff(read_interaction_log(inputs), "received_at"),
            filter_to_cutoff(inputs["item_catalog"], "created_at"),
            filter_to_cutoff(inputs["item_vectors"], "metadata.created_at"),
            Publisher(rescan_sinks, cutoff or queries.RUN_TIME),
        )
    for name in SINK_NAMES:
        assert_rows(
            getattr(delta_sinks, name).read(),
            to_sorted_rows(getattr(rescan_sinks, name).read()),
        )


def test_new_rows_reprocess_only_affected_pairs_without_scanning_backlog(
    spark, sinks, arrivals, tmp_path
):
    sync = DeltaSync(spark, f"{tmp_path}/state", 16)
    publisher = Publisher(sinks, RUN_TIME)
    backlog = [f"old{n}" for n in range(300)]
    first_batch = arrivals(
        saved=[interaction("u", item, item) for item in [*"abc", *backlog]],
        item_catalog=listed(*"bc", *backlog),
        item_vectors=make_listing_vectors(a="LA", c="", z="LA"),
    )
    sync.run(1, *first_batch, publisher)

    # Corrupt every shard that the new rows do not map to, so that reading it would fail.
    shards_df = spark.sql(
        "SELECT pmod(xxhash64(col), 16) FROM explode(array('a', 'b', 'c', 'z'))"
    )
    affected_shards = {shard for (shard,) in shards_df.collect()}
    backups = {
        path: path.read_bytes() for path in (tmp_path / "state").rglob("*.parquet")
    }
    other_files = [
        path
        for path in backups
        if int(path.parent.name.split("=")[1]) % 16 not in affected_shards
    ]
    assert len(other_files) > len(backups) / 2
    for path in other_files:
        path.write_bytes(b"unreadable")
    second_batch = arrivals(
        click_out=[interaction("u", "c", "z")],
        item_catalog=listed("a"),
        item_vectors=make_listing_vectors(b="LB"),
    )
    assert_rows(
        sync.run(2, *second_batch, publisher).select(
            "item_id", "previous_state", "state"
        ),
        [
            ("a", "no_catalog", "repeat"),
            ("b", "no_vector", "published"),
            ("c", "no_listing", "published"),
        ],
    )
    for path in other_files:
        path.write_bytes(backups[path])
    assert sync.waiting().count() == len(backlog) + 1


def test_run_reads_only_affected_sink_shards(spark, sinks, arrivals, tmp_path):
    sync = DeltaSync(spark, f"{tmp_path}/state", 16)
    publisher = Publisher(sinks, RUN_TIME)
    existing_df = spark.range(200).selectExpr(
        "'u' || id AS user_id", "'a' AS item_id", "'L' listing_id"
    )
    sinks.ledger.append(existing_df)
    sinks.serving.append(existing_df.withColumn("item_id", F.lit("b")))
    invalid_clicks = [interaction("", f"item{n}") for n in range(200)]
    item_tables = dict(
        item_catalog=listed(*"abcd"),
        item_vectors=make_listing_vectors(a="A", b="B", c="L", d="D"),
    )
    first_batch = arrivals(click_out=invalid_clicks, **item_tables)
    reject(
        sinks.rejects, "interactions", find_rows_missing_ids(first_batch[0], "user_id")
    )
    sync.run(1, *first_batch, publisher)

    record = (
        sinks.rejects.read().filter(F.col("record").contains('"item7"')).first().record
    )
    shards_df = spark.sql(
        "SELECT pmod(xxhash64(col), 16) FROM explode(array('u7', ?))", [record]
    )
    affected_dirs = {f"shard={shard}" for (shard,) in shards_df.collect()}
    sink_files = list((tmp_path / "sinks").rglob("*.parquet"))
    clicks = [invalid_clicks[7], *(interaction("u7", item, item) for item in "abcd")]
    with unreadable(
        path for path in sink_files if path.parent.name not in affected_dirs
    ) as n_files:
        changes_df = sync.run(2, *arrivals(click_out=clicks), publisher)
    assert n_files > 0.8 * len(sink_files)
    assert_rows(
        changes_df.select("item_id", "state"), [("c", "repeat"), ("d", "published")]
    )
    assert sinks.rejects.read().count() == len(invalid_clicks)


def test_run_is_idempotent_across_failures_and_reruns(spark, sinks, arrivals, tmp_path):
    sync = DeltaSync(spark, f"{tmp_path}/state", 1)
    original_add = ShardedTable.add
    batch = arrivals(
        click_out=[
            interaction(user, item, item) for user in ("u1", "u2") for item in "ab"
        ],
        item_catalog=listed(*"ab"),
        item_vectors=make_listing_vectors(a="L", b="L"),
    )

    def run_sync(run_no=1, **options):
        publisher = Publisher(sinks, RUN_TIME, store=store_refusing_u1, **options)
        return sync.run(run_no, *batch, publisher)

    def fail_on_last_write(table, rows, delivery):
        if "state" in rows.columns:
            raise SinkDown
        return original_add(table, rows, delivery)

    with pytest.raises(PublishingStopped):
        run_sync(stop_after="ledger")
    with pytest.raises(ValueError, match="run 1 has to come"):
        run_sync(2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SinkDown):
        patch.setattr(ShardedTable, "add", fail_on_last_write)
        run_sync()
    states = {"u1": ["refused", "repeat"], "u2": ["published", "repeat"]}
    expected = [
        (1, u, item, None, state)
        for u in states
        for item, state in zip("ab", states[u])
    ]
    assert_rows(run_sync(), expected)
    files_before = sorted(tmp_path.rglob("*"))
    assert_rows(run_sync(), expected)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert [getattr(sinks, name).read().count() for name in SINK_NAMES] == [1, 1, 1]


def test_sync_delta_command_executes_single_run(spark, edge_dir, tmp_path, capsys):
    options = [
        "--data",
        edge_dir,
        "--sinks",
        str(tmp_path),
        "--shards",
        "2",
        "--key-buckets",
        "2",
    ]
    main(["sync-delta", "--run-no", "1", *options])
    expected_counts = dict(
        no_catalog=1, no_listing=1, no_vector=1, published=6, repeat=1
    )
    assert json.loads(capsys.readouterr().out) == expected_counts
