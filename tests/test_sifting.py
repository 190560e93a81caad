import pytest

from tastesync.plans import interactions
from tastesync.scratch import materialize
from tastesync.sources.inputs import Inputs
from tastesync.sync.jobs import sync_items
from tastesync.sync.publisher import Publisher
from tastesync.sync.sinks import SINK_NAMES, Sinks
from tests.support.compare import assert_rows, file_scans
from tests.support.tables import edge_case_tables, read_rows, write_tables

LOGS = (interactions.CLICK, interactions.SAVE)


def prefilter_log(spark, folder):
    inputs = Inputs(spark, folder)
    return interactions.filter_unprocessed_log(
        interactions.read_interaction_log(inputs), inputs["ledger"]
    )


def test_unprocessed_pairs_and_missing_id_rows_match_brute_force(spark, any_dir):
    rows = [
        dict(row, interaction_type=log)
        for log in LOGS
        for row in read_rows(any_dir, log)
    ]
    processed = {
        (row["user_id"], row["item_id"]) for row in read_rows(any_dir, "ledger")
    }
    expected = {}
    for row in rows:
        pair, candidate = (row["user_id"], row["item_id"]), (
            row["interaction_type"],
            row["point_id"],
        )
        if all(pair) and pair not in processed and row["point_id"] is not None:
            expected[pair] = min(expected.get(pair, candidate), candidate)

    pairs_df, missing_id_df = prefilter_log(spark, any_dir)
    assert_rows(pairs_df, [pair + candidate for pair, candidate in expected.items()])
    invalid_rows = [row for row in rows if not (row["user_id"] and row["item_id"])]
    assert invalid_rows
    assert_rows(
        missing_id_df,
        [tuple(row[name] for name in missing_id_df.columns) for row in invalid_rows],
    )


def test_raw_rows_are_hash_aggregated_before_any_sort_or_shuffle(
    spark, edge_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        interactions, "materialize", lambda df: captured_dfs.append(df) or df
    )
    prefilter_log(spark, edge_dir)
    scans = [
        scan
        for scan in file_scans(*captured_dfs)
        if not scan.path.endswith("ledger.parquet")
    ]
    assert len(scans) == len(LOGS)
    for scan in scans:
        operators = (
            node
            for node in scan.above
            if node.endswith(("Aggregate", "Sort", "Exchange"))
        )
        assert next(operators) == "HashAggregate"


@pytest.mark.parametrize("by_lookup", [False, True])
def test_sync_does_not_rescan_logs(spark, tmp_path, monkeypatch, by_lookup):
    inputs = Inputs(spark, write_tables(tmp_path / "inputs", **edge_case_tables()))

    def materialize_then_corrupt_logs(df):
        materialized_df = materialize(df)
        # Deliberately corrupt the files so that a second scan fails.
        for log in LOGS:
            (tmp_path / "inputs" / f"{log}.parquet").write_bytes(b"unreadable")
        return materialized_df

    monkeypatch.setattr(interactions, "materialize", materialize_then_corrupt_logs)
    sinks = Sinks.copied(inputs, str(tmp_path / "sinks"), *SINK_NAMES)
    vectors = (
        (lambda _keys: inputs["item_vectors"]) if by_lookup else inputs["item_vectors"]
    )
    log = interactions.read_interaction_log(inputs)
    run = sync_items(log, inputs["item_catalog"], vectors, Publisher(sinks))
    assert run.summary.rows_inserted == 4
    assert_rows(
        sinks.rejects.read().select("reason"),
        [("missing_item_id",), ("missing_user_id",)],
    )
