import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tastesync.encoders.base import ModelEncoder
from tastesync.plans.interactions import read_interaction_log
from tastesync.sources.calls import RetryPolicy, ThrottledError
from tastesync.sources.inputs import Inputs
from tastesync.sources.tables import BatchRejectedError
from tastesync.sync import queries, sql
from tastesync.sync.jobs import RunSummary, sync_items
from tastesync.sync.publisher import Publisher
from tastesync.sync.sinks import SINK_NAMES, Sinks
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_by_job,
    to_sorted_rows,
)
from tests.support.doubles import (
    CallLog,
    FailingTable,
    JsonStore,
    LengthModel,
    SqliteServingTable,
    SinkDown,
    store_refusing_u1,
)
from tests.support.tables import (
    embedding,
    interaction,
    ppm,
    read_rows,
    vector,
    write_tables,
)

RUN_TIME = datetime(2025, 3, 1)
NO_BACKOFF = RetryPolicy(first_pause=0, cool_down=0)


def run_items(inputs, sinks, **options):
    publisher = Publisher(sinks, RUN_TIME, **options)
    return sync_items(
        read_interaction_log(inputs),
        inputs["item_catalog"],
        inputs["item_vectors"],
        publisher,
    )


def contents(sinks):
    return {name: to_sorted_rows(getattr(sinks, name).read()) for name in SINK_NAMES}


@pytest.fixture(scope="module")
def inputs(spark, edge_dir):
    return Inputs(spark, edge_dir)


@pytest.fixture
def sinks(inputs, tmp_path):
    return Sinks.copied(inputs, str(tmp_path), *SINK_NAMES)


@pytest.fixture(scope="module")
def after_clean_run(inputs, tmp_path_factory):
    clean_sinks = Sinks.copied(
        inputs, str(tmp_path_factory.mktemp("clean")), *SINK_NAMES
    )
    run_items(inputs, clean_sinks)
    return contents(clean_sinks)


@parametrize_by_job(
    (queries.sync_item_vectors, sql.PUBLISHED_ITEM_VECTORS),
    (queries.sync_first_run, sql.FIRST_RUN_VECTORS),
    (queries.sync_resume_after_stop, sql.SINK_ROWS_AFTER_RUN),
    (queries.sync_late_arrivals, sql.PAIRS_BY_PUBLISHING_RUN),
    (queries.sync_sharded_vectors, sql.PUBLISHED_ITEM_VECTORS),
    (queries.backlog_after_indexed_sync, sql.BACKLOG_AFTER_ITEM_RUN),
    (queries.sync_sink_counts, sql.ROWS_PER_SINK),
    (queries.sync_search_text_vectors, sql.PUBLISHED_SEARCH_TEXTS),
    (queries.sync_pin_text_vectors, sql.PUBLISHED_PIN_TEXTS),
    (queries.sync_image_vectors, sql.PUBLISHED_PHOTOS),
)
def test_matches_sql(spark, awkward_dir, tmp_path, job, sql):
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)


def test_item_sync_matches_sql_on_shop_tables(spark, shop_dir, tmp_path):
    published_df = queries.sync_item_vectors(spark, shop_dir, str(tmp_path))
    assert_matches_sql(published_df, sql.PUBLISHED_ITEM_VECTORS, shop_dir)


def test_run_reports_summary_and_rejects_and_rerun_writes_no_files(
    inputs, sinks, tmp_path
):
    assert run_items(inputs, sinks).summary == RunSummary(4, 3, 4, 0.75)
    rejects_by_reason = {
        row.reason: json.loads(row.record) for row in sinks.rejects.read().collect()
    }
    assert rejects_by_reason.keys() == {"missing_user_id", "missing_item_id"}
    assert rejects_by_reason["missing_item_id"]["interaction_type"] == "saved"

    files_before = sorted(tmp_path.rglob("*"))
    assert run_items(inputs, sinks).summary.rows_inserted == 0
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("broken", SINK_NAMES)
def test_sink_failure_skips_later_sinks_and_next_run_recovers(
    inputs, sinks, after_clean_run, broken, after_writing
):
    initial_contents = contents(sinks)
    failing_sinks = replace(
        sinks, **{broken: FailingTable(getattr(sinks, broken), after_writing)}
    )
    with pytest.raises(SinkDown):
        run_items(inputs, failing_sinks)
    written_sinks = SINK_NAMES[: SINK_NAMES.index(broken) + after_writing]
    assert contents(sinks) == initial_contents | {
        name: after_clean_run[name] for name in written_sinks
    }

    assert run_items(inputs, sinks).summary.rows_inserted == 4
    assert contents(sinks) == after_clean_run


def test_unreadable_sink_fails_run(inputs, sinks, tmp_path):
    # Simulate a corrupt ledger file.
    corrupt_dir = tmp_path / "ledger" / "0000000001-append-damaged"
    corrupt_dir.mkdir(parents=True)
    (corrupt_dir / "_SUCCESS").touch()
    (corrupt_dir / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        run_items(inputs, sinks)
    assert not (tmp_path / "user_vectors").exists()


def test_user_rejected_by_store_stays_pending(inputs, sinks, after_clean_run):
    partial_run = run_items(inputs, sinks, store=store_refusing_u1)
    assert partial_run.summary == RunSummary(4, 2, 2, 0.5)
    assert sinks.rejects.read().filter(F.col("reason").contains("quota")).count() == 2

    assert {row.user_id for row in run_items(inputs, sinks).batch.collect()} == {"u1"}
    assert contents(sinks) == after_clean_run


def test_serving_constraint_violation_rejects_row_and_run_completes(
    inputs, sinks, edge_dir, tmp_path
):
    serving = SqliteServingTable(
        tmp_path / "serving.db", "item_id <> 'b'", read_rows(edge_dir, "serving")
    )
    sinks = replace(sinks, serving=serving)
    with pytest.raises(BatchRejectedError):
        run_items(inputs, sinks)
    run = run_items(inputs, sinks, serving_client=serving.connect)
    assert run.summary == RunSummary(4, 3, 3, 0.75)
    assert_rows(
        sinks.serving.read().select("item_id"), [("a",), ("d",), ("23",), ("3",)]
    )
    [rejected] = sinks.rejects.read().filter("source = 'serving'").collect()
    assert (
        "item_id <> 'b'" in rejected.reason
        and json.loads(rejected.record)["item_id"] == "b"
    )
    assert Publisher(sinks).finish_pending().isEmpty()


def test_transient_store_errors_are_retried_without_data_loss(
    inputs, sinks, after_clean_run, tmp_path
):
    call_log = CallLog(tmp_path)
    failures = [ThrottledError(), ConnectionResetError()]

    @contextmanager
    def connect():
        def write(namespace, vectors):
            if failures:
                raise failures.pop()
            for record in vectors:
                call_log.note(namespace, record["id"])

        yield write

    run = run_items(inputs, sinks, store=connect, retries=NO_BACKOFF)
    assert (
        run.summary == RunSummary(4, 3, 4, 0.75) and contents(sinks) == after_clean_run
    )
    assert sorted(call_log.read()) == [
        ("1", "p23"),
        ("12", "p3"),
        ("u1", "pa"),
        ("u1", "pb"),
    ]
    assert sinks.rejects.read().filter("source = 'vector_store'").isEmpty()


@pytest.mark.parametrize(
    ("error", "raised", "calls_per_task"),
    [(ConnectionError, "StoreUnavailable", 6), (PermissionError, "PermissionError", 1)],
)
def test_unavailable_store_fails_fast_without_rejecting_rows(
    inputs, sinks, tmp_path, error, raised, calls_per_task
):
    call_log = CallLog(tmp_path)
    initial_contents = contents(sinks)

    @contextmanager
    def connect():
        def write(namespace, vectors):
            call_log.note(TaskContext.get().taskAttemptId())
            raise error

        yield write

    with pytest.raises(Exception, match=raised):
        run_items(inputs, sinks, store=connect, retries=NO_BACKOFF)
    assert max(Counter(call_log.read()).values()) == calls_per_task
    assert contents(sinks) == initial_contents
    assert sinks.rejects.read().filter("source = 'vector_store'").isEmpty()


def test_on_written_is_called_before_next_sink_is_written(inputs, sinks, tmp_path):
    events = []

    def record_write(event):
        existing_sinks = [name for name in SINK_NAMES if (tmp_path / name).exists()]
        events.append((event.sink, event.n_rows, existing_sinks))

    run_items(inputs, sinks, on_written=record_write)
    assert events == [
        (name, 4, list(SINK_NAMES[: i + 1])) for i, name in enumerate(SINK_NAMES)
    ]


def test_run_summary_needs_no_extra_spark_job(inputs, sinks, monkeypatch):
    for action in ("collect", "count"):
        monkeypatch.setattr(type(inputs["ledger"]), action, None)
    assert run_items(inputs, sinks).summary == RunSummary(4, 3, 4, 0.75)


def test_hosted_sync_matches_sql(spark, awkward_dir, tmp_path):
    store = JsonStore(tmp_path, read_rows(awkward_dir, "item_vectors"))
    report_df = queries.sync_hosted_store(
        spark, awkward_dir, store.lookup, store.connect
    )
    assert_matches_sql(report_df, sql.USER_REPORT_AFTER_REJECTIONS, awkward_dir)


def test_json_store_preserves_schemaless_metadata_and_bad_values_do_not_block_sync(
    spark, tmp_path
):
    vectors = [
        vector(
            "top",
            "a",
            embedding(1),
            listing_id=77,
            size="M",
            created_at="2025-01-02T03:04:05",
        ),
        vector("top", "b", embedding(1), listing_id="LB", price="12,50", tags=["x", 1]),
        vector(
            "top",
            "c",
            embedding(1),
            listing_id="0",
            updated_at="2025-01-02T03:00:00+01:00",
        ),
        vector("top", "d", embedding(1), listing_id=0),
        vector("top", "e", embedding(), listing_id="LE"),
    ]
    input_dir = write_tables(
        tmp_path / "inputs",
        saved=[interaction("u", item, item) for item in "abcde"],
        item_catalog=[dict(id=item, category_type="top") for item in "abcde"],
    )
    store = JsonStore(tmp_path, vectors)
    out_dir = str(tmp_path / "sinks")
    for expected in (("u", 5, 5, 3), ("u", 2, 2, 0)):
        report_df = queries.sync_hosted_store(
            spark, input_dir, store.lookup, store.connect, out_dir
        )
        assert_rows(report_df, [expected])
    expected_metadata = {
        "a": dict(listing_id="77", size="M", created_at="2025-01-02T03:04:05"),
        "b": dict(listing_id="LB", price="12,50", tags=["x", 1]),
        "c": dict(listing_id="0", updated_at="2025-01-02T02:00:00"),
    }
    assert {v["id"]: v["metadata"] for v in store.uploaded()} == {
        item: dict(metadata, user_id="u", item_id=item)
        for item, metadata in expected_metadata.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.sync_item_vectors,
        queries.sync_search_text_vectors,
        queries.sync_image_vectors,
    ],
)
def test_readback_scans_only_current_batch_files(spark, awkward_dir, tmp_path, job):
    sinks = Sinks.copied(Inputs(spark, awkward_dir), str(tmp_path), *SINK_NAMES)
    sinks.user_vectors.replace(sinks.user_vectors.read())
    files = job(spark, awkward_dir, str(tmp_path)).inputFiles()
    [batch] = sinks.batches.newest_first()
    assert files and all(batch.label in file for file in files)


def test_shared_point_id_stores_vector_of_lowest_item_id(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "inputs",
        click_out=[interaction("u", "b", "p")],
        saved=[interaction("u", "a", "p")],
        item_catalog=[
            dict(id="a", category_type="top"),
            dict(id="b", category_type="shoe"),
        ],
        item_vectors=[
            vector("top", "p", embedding(1), listing_id="LA"),
            vector("shoe", "p", embedding(2), listing_id="LB"),
        ],
    )
    assert_rows(
        queries.sync_first_run(spark, input_dir, str(tmp_path / "sinks")),
        [("u", "a", "p", "LA", embedding(1)), ("u", "b", "p", "LB", embedding(1))],
    )


def test_search_queries_store_source_row_as_metadata_and_skip_serving(
    spark, edge_dir, tmp_path
):
    encoder = ModelEncoder(LengthModel)
    queries.sync_search_text_vectors(spark, edge_dir, str(tmp_path), encoder=encoder)
    output_sinks = Sinks.at(spark, str(tmp_path))
    labels = output_sinks.ledger.labels()
    metadata_cols = (
        f"metadata.{name}" for name in ("query_id", "image_url", "received_at")
    )
    assert_rows(
        output_sinks.user_vectors.written(labels).select(
            "namespace", *metadata_cols, "embedding"
        ),
        [
            ("u1", "q2", "i1", datetime(2025, 1, 2), embedding(20)),
            ("u2", "q5", None, datetime(2025, 1, 5), embedding(20)),
        ],
    )
    ledger_df = output_sinks.ledger.written(labels).select("query_id", "item_id")
    assert_rows(ledger_df, [("q2", None), ("q5", None)])
    assert_rows(output_sinks.rejects.read().select("reason"), [("missing_user_id",)])
    assert not (tmp_path / "serving").exists()


def test_invalid_image_is_rejected_without_blocking_its_listing(spark, tmp_path):
    # The corrupt and missing images are synthetic test data.
    image_urls = {
        "a": "undecodable",
        "b": "denied",
        "c": "gone",
        "d": None,
        "e": "good",
        "": "good",
    }
    input_dir = write_tables(
        tmp_path / "inputs",
        image_rows=[
            dict(user_id="u", item_id=item, image_location=url, listing_id="L")
            for item, url in image_urls.items()
        ],
        image_files=[
            dict(url="undecodable", status=200, content=ppm(1, 1, b"ab\0")),
            dict(url="denied", status=403, content=ppm(1, 1, b"abc")),
            dict(url="good", status=200, content=ppm(1, 1, b"abc")),
        ],
    )
    out_dir = str(tmp_path / "sinks")
    published_df = queries.sync_image_vectors(
        spark, input_dir, out_dir, None, ModelEncoder(LengthModel)
    )
    assert_rows(published_df.select("item_id", "embedding"), [("e", embedding(14))])
    reasons = sorted(
        row.reason for row in Sinks.at(spark, out_dir).rejects.read().collect()
    )
    assert reasons == [
        "bad_image",
        "http_error",
        "missing_item_id",
        "no_url",
        "unreachable",
    ]
