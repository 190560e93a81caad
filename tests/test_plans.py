from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastesync.plans import batches, queries, sql
from tastesync.plans.interactions import read_interaction_log
from tastesync.sources.images import table_fetcher
from tastesync.sources.inputs import Inputs
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    get_executed_plan,
)
from tests.support.tables import awkward_tables, ppm, read_rows, write_tables


@parametrize_by_job(
    (queries.interactions_union, sql.DISTINCT_INTERACTIONS),
    (queries.seen_pairs, sql.SEEN_PAIRS),
    (queries.pending_interactions, sql.PENDING_INTERACTIONS),
    (queries.pending_interaction_page, sql.PENDING_PAGE),
    (queries.pending_user_bundles, sql.USER_BUNDLES),
    (queries.namespace_requests, sql.LOOKUP_REQUESTS),
    (queries.pending_search_queries, sql.PENDING_SEARCH_QUERIES),
    (queries.pending_pin_queries, sql.PENDING_PIN_QUERIES),
    (queries.pending_query_pages, sql.QUERY_PAGES),
    (queries.query_backlog_drain, sql.DRAIN_SCHEDULE),
    (queries.vector_fetch, sql.FETCHED_VECTORS),
    (queries.vector_dataset, sql.VECTOR_DATASET),
    (queries.text_dataset, sql.TEXT_DATASET),
    (queries.image_dataset, sql.IMAGE_DATASET),
    (queries.user_vector_batch, sql.VECTOR_RECORDS),
    (queries.sync_user_report, sql.USER_REPORT),
    (queries.sync_run_summary, sql.RUN_SUMMARY),
    (queries.sync_run_progress, sql.RUN_PROGRESS),
)
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(job(spark, any_dir), sql, any_dir)


def test_pending_interactions_edge_cases(spark, edge_dir):
    pending = queries.pending_interactions(spark, edge_dir)
    clicks = [
        ("1", "23"),
        ("12", "3"),
        ("u1", "a"),
        ("u1", "d"),
        ("u2", "e"),
        ("u3", "f"),
    ]
    assert_rows(
        pending.select("user_id", "item_id", "interaction_type"),
        [(*pair, "click_out") for pair in [*clicks, (None, "a")]]
        + [("u1", "b", "saved"), ("u1", "g", "saved")],
    )


def test_batch_maps_each_vector_to_the_correct_item(spark, edge_dir):
    batch = queries.user_vector_batch(spark, edge_dir)
    assert_rows(
        batch.select("namespace", "metadata.item_id", "id", F.col("embedding")[0]),
        [
            ("1", "23", "p23", 8),
            ("12", "3", "p3", 9),
            ("u1", "a", "pa", 1),
            ("u1", "b", "pb", 2),
        ],
    )


def test_user_counts_as_attempted_only_if_a_vector_was_fetched(
    spark, edge_dir, empty_dir
):
    assert_rows(queries.sync_run_summary(spark, edge_dir), [(4, 3, 4, 0.75)])
    assert_rows(queries.sync_run_summary(spark, empty_dir), [(0, 0, 0, 0.0)])


def test_older_query_becomes_pending_once_the_latest_is_processed(spark, edge_dir):
    pending = queries.pending_search_queries(spark, edge_dir)
    assert sorted(row.query_id for row in pending.collect()) == [
        "q2",
        "q4",
        "q5",
        "q6",
        "q7",
    ]


def test_drain_schedule_matches_iterative_simulation(spark, awkward_dir):
    log = [row for row in read_rows(awkward_dir, "pin_queries") if row["user_id"]]
    log.sort(key=lambda row: (row["created_at"] or datetime.min, row["id"]))
    processed = {
        (row["user_id"], row["query_id"]) for row in read_rows(awkward_dir, "ledger")
    }
    expected, run_no = [], 0
    while pending := [
        row for row in log if (row["user_id"], row["id"]) not in processed
    ]:
        run_no += 1
        latest_by_key = {
            (row["user_id"], row["pin_id"], row["text"]): row for row in pending
        }
        scheduled = {(row["user_id"], row["id"]) for row in latest_by_key.values()}
        expected += [(*query, run_no) for query in scheduled]
        processed |= scheduled
    assert run_no > 1
    assert_rows(queries.query_backlog_drain(spark, awkward_dir), expected)


def test_image_dataset_skips_served_pairs_and_deduplicates_urls(spark, tmp_path):
    rows = [
        ("u1", "served"),
        ("u2", "shared"),
        ("u3", "shared"),
        ("u4", "gone"),
        ("u5", None),
    ]
    data_dir = write_tables(
        tmp_path,
        image_rows=[
            dict(user_id=user, item_id="a", image_location=url) for user, url in rows
        ],
        image_files=[
            dict(url=url, status=200, content=ppm(1, 1, b"abc")) for _, url in rows[:2]
        ],
        serving=[dict(user_id="u1", item_id="a")],
    )
    requested_urls = []

    def fetcher(urls):
        requested_urls.extend(row.url for row in urls.collect())
        return table_fetcher(Inputs(spark, data_dir)["image_files"])(urls)

    assert_rows(
        queries.image_dataset(spark, data_dir, fetcher).select("user_id"),
        [("u2",), ("u3",)],
    )
    assert sorted(requested_urls) == ["gone", "shared"]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 10_000), partitions=st.integers(1, 5))
def test_batch_does_not_depend_on_row_order(spark, tmp_path_factory, seed, partitions):
    data_dir = write_tables(tmp_path_factory.mktemp("shuffled"), **awkward_tables(seed))
    inputs = Inputs(spark, data_dir)
    tables = [
        inputs[name] for name in ("item_catalog", "item_vectors", "ledger", "serving")
    ]
    log, catalog, vectors, ledger, serving = (
        table.repartition(partitions)
        for table in (read_interaction_log(inputs), *tables)
    )
    facts = batches.pair_facts(log, catalog, vectors, ledger, serving)
    batch = batches.build_item_batch(
        batches.listing_choices(facts, ledger).filter("publish"), vectors
    )
    assert_matches_sql(batches.vector_records(batch), sql.VECTOR_RECORDS, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        queries.pending_interactions,
        queries.pending_search_queries,
        queries.vector_dataset,
        queries.text_dataset,
        queries.user_vector_batch,
        queries.sync_run_progress,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, edge_dir, job
):
    plan = get_executed_plan(job(spark, edge_dir))
    for slow_operator in (
        "Python",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert slow_operator not in plan


def test_batch_plan_prunes_columns_and_scans_embeddings_once(spark, edge_dir):
    plan = get_executed_plan(queries.user_vector_batch(spark, edge_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("embedding" in scan for scan in scans) == 1
    assert not any("received_at" in scan for scan in scans)
