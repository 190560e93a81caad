from dataclasses import replace
from itertools import takewhile

import pytest

from tastesync.plans import batches, interactions, searches
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import (
    USER_ITEM_KEY,
    SERVING,
    USER_LISTING_KEY,
    USER_QUERY_KEY,
)
from tastesync.sync.sinks import SINK_NAMES, Sinks
from tests.support.compare import assert_rows, file_scans, to_sorted_rows


def pending_pairs(inputs, sinks):
    processed_keys = sinks.keys("ledger", USER_ITEM_KEY), sinks.keys(
        "serving", USER_ITEM_KEY
    )
    return interactions.pending_pairs(
        interactions.read_interaction_log(inputs),
        inputs["item_catalog"],
        *processed_keys,
    )


def listing_choices(inputs, sinks):
    source_dfs = (
        interactions.read_interaction_log(inputs),
        inputs["item_catalog"],
        inputs["item_vectors"],
    )
    facts_df = batches.pair_facts(
        *source_dfs,
        sinks.keys("ledger", USER_ITEM_KEY),
        sinks.keys("serving", USER_ITEM_KEY),
    )
    return batches.listing_choices(facts_df, sinks.keys("ledger", USER_LISTING_KEY))


def pending_queries(inputs, sinks):
    processed_keys = sinks.keys("ledger", USER_QUERY_KEY)
    return searches.pending_queries(
        inputs["search_queries"], processed_keys, "image_url"
    )


@pytest.mark.parametrize("n_buckets", [2, 5])
@pytest.mark.parametrize(
    ("plan", "n_indexes"),
    [(pending_pairs, 2), (listing_choices, 3), (pending_queries, 1)],
)
def test_bucketed_key_index_joins_without_shuffle_and_preserves_results(
    spark, settings, awkward_dir, tmp_path, plan, n_indexes, n_buckets
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, awkward_dir)
    unindexed_sinks = Sinks.copied(inputs, str(tmp_path), *SINK_NAMES)
    result_df = plan(inputs, replace(unindexed_sinks, key_buckets=n_buckets))
    index_scans = [scan for scan in file_scans(result_df) if "/_keys/" in scan.path]
    assert len(index_scans) == n_indexes
    for scan in index_scans:
        assert "Exchange" not in takewhile(lambda node: "Join" not in node, scan.above)
    assert_rows(result_df, to_sorted_rows(plan(inputs, unindexed_sinks)))


def test_key_index_updates_incrementally_from_new_writes(spark, tmp_path):
    def make_serving_df(*items):
        return spark.createDataFrame([("u", item, "p") for item in items], SERVING)

    def get_indexed_items():
        return sorted(
            row.item_id for row in sinks.keys("serving", USER_ITEM_KEY).keys.collect()
        )

    sinks = replace(Sinks.at(spark, f"{tmp_path}/the shop's"), key_buckets=2)
    assert get_indexed_items() == []
    sinks.serving.append(make_serving_df("a", "a", None))
    assert get_indexed_items() == ["a"]
    sinks.serving.upsert(make_serving_df("b"))
    sinks.serving.append(make_serving_df("c"))
    assert get_indexed_items() == ["a", "b", "c"]

    files_before = sorted(tmp_path.rglob("*.parquet"))
    assert (
        get_indexed_items() == ["a", "b", "c"]
        and sorted(tmp_path.rglob("*.parquet")) == files_before
    )

    sinks.serving.replace(make_serving_df("c"))
    sinks.serving.upsert(make_serving_df("d"))
    assert get_indexed_items() == ["c", "d"]
    assert spark.catalog.listTables(pattern="key_index*") == []


def test_user_index_reflects_appends_upserts_and_overwrites(spark, tmp_path):
    def make_serving_df(*items):
        rows = [(user, item, "p") for user in ("u", "v", None) for item in items]
        return spark.createDataFrame(rows, SERVING)

    def get_indexed_items():
        matches = sinks.near(
            "serving", USER_ITEM_KEY, make_serving_df("any").filter("user_id = 'u'"), 64
        ).collect()
        assert {row.user_id for row in matches} == {"u"}
        return sorted(row.item_id for row in matches)

    sinks = Sinks.at(spark, str(tmp_path), serving=make_serving_df("a"))
    assert get_indexed_items() == ["a"]
    sinks.serving.upsert(make_serving_df("b"))
    sinks.serving.append(make_serving_df("c"))
    assert get_indexed_items() == ["a", "b", "c"]

    files_before = sorted(tmp_path.rglob("*.parquet"))
    assert (
        get_indexed_items() == ["a", "b", "c"]
        and sorted(tmp_path.rglob("*.parquet")) == files_before
    )

    sinks.serving.replace(make_serving_df("c"))
    assert get_indexed_items() == ["c"]
    sinks.serving.upsert(make_serving_df("d"))
    assert get_indexed_items() == ["c", "d"]
