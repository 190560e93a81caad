import json
from datetime import datetime
from uuid import uuid4

import pytest

from tastesync.cli import main
from tastesync.sources.inputs import Inputs, MissingColumnError
from tastesync.sync.sinks import Sinks
from tests.support.compare import assert_rows
from tests.support.tables import embedding


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses its JSON output, if any."""

    def run_command(command: str):
        main(command.split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def sinks(spark, tmp_path):
    return Sinks.at(spark, str(tmp_path / "sinks"))


@pytest.fixture
def places(edge_dir, tmp_path):
    return f"--data {edge_dir} --sinks {tmp_path}/sinks"


def test_import_is_idempotent_and_stopped_sync_resumes(run, places, sinks):
    assert len(run(f"maintain import-sinks {places}")["imported"]) == 3
    assert run(f"maintain import-sinks {places}") == {"imported": []}

    stopped = run(
        f"sync-items {places} --run-time 2025-03-01T01:00+01:00 --stop-after ledger"
    )
    assert stopped == {"stopped": "batch 1 stopped after ledger"}
    assert sinks.serving.read().count() == 1

    resumed = run(f"sync-items {places}")
    assert resumed == dict(
        users_attempted=4, users_succeeded=3, rows_inserted=4, success_rate=0.75
    )
    assert sinks.serving.read().count() == 5
    assert_rows(
        sinks.ledger.read().select("created_at").dropna(), [(datetime(2025, 3, 1),)] * 4
    )


def test_item_sync_with_csv_source_store_clients_and_jdbc_sink(
    spark, run, places, tmp_path
):
    (tmp_path / "clicks.csv").write_text("point_id;user_id;item_id\npz;u9;a\n")
    jdbc_url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    summary = run(
        f"sync-items {places} --source click_out={tmp_path}/clicks.csv --format click_out=csv"
        f" --option click_out.sep=; --serving-jdbc {jdbc_url} serving"
        " --vector-lookup tests.support.doubles:knows_every_point"
        " --vector-store tests.support.doubles:store_refusing_u1"
    )
    assert summary == dict(
        users_attempted=2, users_succeeded=1, rows_inserted=1, success_rate=0.5
    )
    assert_rows(spark.read.jdbc(jdbc_url, "serving"), [("u9", "a", "pz")])


@pytest.mark.parametrize("container", ["named_struct", "map"])
def test_preserves_metadata_fields_not_in_schema(
    spark, run, places, sinks, tmp_path, container
):
    spark.sql(f"""SELECT 'top' AS namespace, 'pa' AS id, array(1F) AS embedding,
                   {container}('listing_id', 'L', 'created_at', '2025-01-02T03:04:05', 'size', 'M')
                       AS metadata""").write.parquet(f"{tmp_path}/vectors")
    run(f"sync-items {places} --source item_vectors={tmp_path}/vectors")
    metadata_df = sinks.user_vectors.read().select("metadata.*")
    assert_rows(
        metadata_df.select("item_id", "created_at", "extra"),
        [("a", datetime(2025, 1, 2, 3, 4, 5), '{"size":"M"}')],
    )


def test_query_sync_with_custom_model(run, places, sinks):
    command = f"sync-queries {places} --log search_queries --word-threshold 2"
    model_args = "--model-factory tests.support.doubles:LengthModel"
    assert run(f"{command} --pin-column image_url {model_args}") == {"rows_inserted": 3}
    assert_rows(sinks.user_vectors.read().select("embedding"), [(embedding(20),)] * 3)
    with pytest.raises(MissingColumnError, match="pin_id"):
        run(f"{command} --pin-column pin_id")


def test_photo_sync_then_export(run, awkward_dir, tmp_path):
    path_args = f"--data {awkward_dir} --sinks {tmp_path}/sinks"
    rows_inserted = run(f"sync-photos {path_args} --fetcher table")["rows_inserted"]
    run(f"maintain export-vectors {path_args} --to {tmp_path}/export")
    exported = b"".join(
        file.read_bytes() for file in (tmp_path / "export").glob("part-*")
    )
    assert 0 < rows_inserted == len(exported.splitlines())


def test_every_maintenance_task_runs_on_live_sinks(run, places, sinks, tmp_path):
    (tmp_path / "delivery.json").write_text(
        '{"id": "pb", "user_id": "u1", "item_id": "b"}\n'
    )
    for task, expected_report in (
        ("import-sinks", {"imported": ["user_vectors", "ledger", "serving"]}),
        (f"load-ledger --lines {tmp_path}/delivery.json", {}),
        ("backfill-listings", {"rows_filled": 1}),
        ("compact-ledger", {"rows_left": 3}),
        ("restore-vectors", {"vectors_restored": 1}),
        ("repair-mix-ups", {"rows_changed": 0}),
        ("roll-back --since 2025-01-15", {"users_affected": 0}),
        ("repair-serving", {"rows_added": 2}),
        ("upsert-serving", {"rows_written": 1}),
        ("remove-duplicates", {"vectors_deleted": 0}),
        ("refresh-copies", {"vectors_refreshed": 0}),
        ("reencode-queries", {"vectors_changed": 0}),
        ("purge-retired", {"users_affected": 0}),
        ("merge-changes", {}),
        ("purge-inactive --active-since 2025-02-15", {"users_deleted": 1}),
    ):
        assert run(f"maintain {task} {places}") == expected_report
    assert sinks.user_vectors.read().isEmpty()


def test_rebuild_is_noop_after_sync_from_shards(run, places, tmp_path):
    shards_dir = f"{tmp_path}/shards"
    with pytest.raises(SystemExit, match="no sharded vectors"):
        run(f"sync-items {places} --vector-shards {shards_dir}")
    assert run(f"maintain shard-vectors {places} --to {shards_dir}") == {
        "vectors_added": 9
    }
    assert (
        run(f"sync-items {places} --vector-shards {shards_dir}")["rows_inserted"] == 6
    )
    client = "tests.support.doubles:store_accepting_all"
    assert run(f"maintain rebuild-collections {places} --vector-client {client}") == {}


def test_stream_reads_landing_directories(
    spark, run, places, edge_dir, sinks, tmp_path
):
    command = f"stream sync-items {places} --state {tmp_path}/state"
    for table_name in ("click_out", "saved"):
        Inputs(spark, edge_dir)[table_name].write.parquet(f"{tmp_path}/{table_name}")
        command += f" --source {table_name}={tmp_path}/{table_name}"
    run(command)
    assert sinks.serving.read().count() == 6


def test_runs_job_by_name_with_parameters(spark, run, edge_dir, tmp_path):
    command = (
        f"run pending_interaction_page --data {edge_dir} --page-size 2 --page-no 1"
    )
    run(f"{command} --result {tmp_path}/page")
    page_df = spark.read.parquet(f"{tmp_path}/page").select("user_id", "item_id")
    assert_rows(page_df, [("u1", "a"), ("u1", "b")])


def test_rejects_unknown_table_name(run, places):
    with pytest.raises(SystemExit):
        run(f"sync-items {places} --source clicks=/somewhere")
