"""Check each job's report against reference SQL, then its output tables against the report."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from tastesync.maintenance import queries, sql
from tastesync.maintenance.faulty_runs import roll_back
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import ITEM_VECTORS, VECTOR_KEY
from tastesync.sources.tables import FolderTable
from tastesync.sync.sinks import SINK_NAMES, Sinks
from tests.support.compare import assert_matches_sql, assert_rows, to_sorted_rows
from tests.support.doubles import FailingTable, SinkDown
from tests.support.tables import embedding, interaction, vector, write_tables


class MaintenanceHarness:
    """Run jobs on copies of the input tables and keep a snapshot of their initial state."""

    def __init__(self, spark, data_dir, out_dir):
        self._arguments = spark, data_dir, out_dir
        inputs = Inputs(spark, data_dir)
        sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
        self._tables = {name: getattr(sinks, name) for name in SINK_NAMES}
        self._tables["item_vectors"] = FolderTable(
            spark,
            f"{out_dir}/item_vectors",
            ITEM_VECTORS,
            VECTOR_KEY,
            inputs["item_vectors"],
        )
        self._before = {name: table.read() for name, table in self._tables.items()}

    def run(self, job, expected_sql=None):
        report = job(*self._arguments)
        if expected_sql:
            assert_matches_sql(report, expected_sql, self._arguments[1])
            assert not report.isEmpty()
        return report.collect()

    def before(self, name):
        return to_sorted_rows(self._before[name])

    def now(self, name):
        return to_sorted_rows(self._tables[name].read())

    def alone(self, name):
        """Return the sink's rows from the output directory only, without the input tables."""
        spark, _, out_dir = self._arguments
        return to_sorted_rows(getattr(Sinks.at(spark, out_dir), name).read())


@pytest.fixture
def trial(spark, awkward_dir, tmp_path):
    return MaintenanceHarness(spark, awkward_dir, str(tmp_path))


def test_serving_repair(trial):
    added = trial.run(queries.serving_repair, sql.RESTORED_SERVING_ROWS)
    assert Counter(trial.now("serving")) == Counter(
        [*trial.before("serving"), *map(tuple, added)]
    )
    assert trial.alone("serving") == trial.now("serving")
    assert not trial.run(queries.serving_repair)


def test_ledger_compaction(trial):
    compacted = trial.run(queries.ledger_compaction, sql.COMPACTED_LEDGER)
    assert sum(row.n_appends for row in compacted) == len(trial.before("ledger"))
    assert Counter(trial.run(queries.ledger_compaction)) == Counter(compacted)


def test_ledger_listing_backfill(trial):
    filled = trial.run(queries.ledger_listing_backfill, sql.FILLED_LEDGER)
    assert Counter(row[:6] for row in trial.now("ledger")) == Counter(
        row[:6] for row in filled
    )
    assert not any(
        row.filled_from for row in trial.run(queries.ledger_listing_backfill)
    )


def test_duplicate_listing_cleanup(trial):
    deleted = {
        row[:2]
        for row in trial.run(queries.duplicate_listing_cleanup, sql.DUPLICATE_LISTINGS)
    }
    expected = [row for row in trial.before("user_vectors") if row[:2] not in deleted]
    assert trial.now("user_vectors") == expected
    assert trial.now("serving") == [
        s for s in trial.before("serving") if (s[0], s[2]) not in deleted
    ]
    assert trial.now("ledger") == trial.before("ledger")
    assert not trial.run(queries.duplicate_listing_cleanup)


def test_stale_vector_refresh(trial):
    refreshed = {
        row[:2]
        for row in trial.run(queries.stale_vector_refresh, sql.REFRESHED_VECTORS)
    }
    for old, new in zip(
        trial.before("user_vectors"), trial.now("user_vectors"), strict=True
    ):
        assert (old != new) == (new[:2] in refreshed)
        for preserved_field in ("user_id", "item_id", "query_id", "text"):
            assert (old[3] or {}).get(preserved_field) == (new[3] or {}).get(
                preserved_field
            )
    assert trial.alone("user_vectors") == trial.now("user_vectors")
    assert not trial.run(queries.stale_vector_refresh)


def test_query_vector_reencode(trial):
    changed = trial.run(queries.query_vector_reencode, sql.REENCODED_QUERY_VECTORS)
    reencoded = {row[:2]: row.embedding for row in changed}
    expected = [
        (*v[:2], reencoded.get(v[:2], v[2]), v[3]) for v in trial.before("user_vectors")
    ]
    assert trial.now("user_vectors") == expected
    assert not trial.run(queries.query_vector_reencode)


def test_lost_vector_restore(trial):
    restored = {
        row[:2] for row in trial.run(queries.lost_vector_restore, sql.RESTORED_VECTORS)
    }
    after = trial.now("user_vectors")
    assert [row for row in after if row[:2] not in restored] == trial.before(
        "user_vectors"
    )
    assert {row[:2] for row in after} >= restored
    assert not trial.run(queries.lost_vector_restore)


def test_restore_matches_on_category_and_listing_and_skips_retired_items(
    spark, tmp_path
):
    categories = [("a", "bag"), ("a", "top"), ("b", "top"), ("c", "top")]
    listings = {
        "a": "top-a",
        "b": None,
        "c": "another listing",
        "retired": "top-retired",
    }
    data_dir = write_tables(
        tmp_path,
        item_catalog=[
            dict(id=item, category_type=category) for item, category in categories
        ],
        item_vectors=[
            vector(category, item, embedding(1), listing_id=f"{category}-{item}")
            for category in ("bag", "top")
            for item in listings
        ],
        ledger=[
            dict(user_id="u", id=i, item_id=i, listing_id=id)
            for i, id in listings.items()
        ],
    )
    restored = queries.lost_vector_restore(spark, data_dir).select("id", "listing_id")
    assert_rows(restored, [("a", "top-a"), ("b", "top-b")])


def test_mixed_up_vector_repair(trial):
    changed = trial.run(queries.mixed_up_vector_repair, sql.REPAIRED_MISMATCHES)
    for name in SINK_NAMES:
        before, after = (
            Counter(map(repr, read(name))) for read in (trial.before, trial.alone)
        )
        n_changed = sum(row.sink == name for row in changed)
        assert (before - after).total() == (after - before).total() == n_changed
    assert not trial.run(queries.mixed_up_vector_repair)


def test_mismatched_vector_is_repaired_in_every_sink(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        saved=[interaction("u", "b", "p"), interaction("u", "a", "p")],
        item_vectors=[vector("top", "p", embedding(1), listing_id="right")],
        user_vectors=[vector("u", "p", embedding(2), listing_id="wrong", item_id="z")],
        ledger=[
            dict(user_id="u", id="p", item_id=item, listing_id="wrong")
            for item in ("b", "")
        ],
        serving=[dict(user_id="u", point_id="p", item_id=item) for item in "zb"],
    )
    assert_rows(
        queries.mixed_up_vector_repair(spark, data_dir).drop("user_id", "point_id"),
        [
            ("user_vectors", "z", "a", "right", embedding(1)),
            ("ledger", "b", "b", "right", None),
            ("serving", "z", "a", None, None),
        ],
    )


def test_retried_rollback_matches_uninterrupted_rollback(
    spark, awkward_dir, trial, tmp_path
):
    report = trial.run(queries.sync_run_rollback, sql.ROLLED_BACK_COUNTS)
    sinks = Sinks.copied(
        Inputs(spark, awkward_dir), str(tmp_path / "stopped"), *SINK_NAMES
    )
    with pytest.raises(SinkDown):
        roll_back(
            replace(sinks, ledger=FailingTable(sinks.ledger, False)),
            datetime(2025, 1, 15),
        )
    roll_back(sinks, datetime(2025, 1, 15))
    for name, count_col in zip(SINK_NAMES, ("n_vectors", "n_ledger", "n_serving")):
        assert to_sorted_rows(getattr(sinks, name).read()) == (
            remaining := trial.alone(name)
        )
        assert len(trial.before(name)) - len(remaining) == sum(
            row[count_col] for row in report
        )
    assert not trial.run(queries.sync_run_rollback)


def test_retired_item_purge(trial):
    report = trial.run(queries.retired_item_purge, sql.RETIRED_ITEM_COUNTS)
    for table, count_col in (
        ("user_vectors", "n_vectors_deleted"),
        ("serving", "n_serving_deleted"),
    ):
        deleted_per_user = Counter(row[0] for row in trial.before(table))
        deleted_per_user.subtract(row[0] for row in trial.now(table))
        assert deleted_per_user == Counter(
            {row.user_id: row[count_col] for row in report}
        )
    assert not trial.run(queries.retired_item_purge)


def test_inactive_user_purge(trial):
    inactive = {
        row[0]
        for row in trial.run(queries.inactive_user_purge, sql.INACTIVE_USER_COUNTS)
    }
    for table, user_idx in (("user_vectors", 0), ("ledger", 2), ("serving", 0)):
        assert trial.now(table) == [
            row for row in trial.before(table) if row[user_idx] not in inactive
        ]
    assert not trial.run(queries.inactive_user_purge)


def test_vector_namespace_repair(trial):
    plan = trial.run(queries.vector_namespace_repair, sql.MISPLACED_VECTORS)
    assert {row.action for row in plan} == {"moved", "dropped"}
    targets = {row[:2]: row.home if row.action == "moved" else None for row in plan}
    remapped = [
        (targets.get(row[:2], row[0]), *row[1:]) for row in trial.before("item_vectors")
    ]
    expected = [row for row in remapped if row[0] is not None]
    after = {row[:2]: row for row in trial.now("item_vectors")}
    assert after == {row[:2]: row for row in expected}
    assert len(after) == len(expected) == len(trial.now("item_vectors"))


def test_item_vector_backfill(trial):
    added = trial.run(queries.item_vector_backfill, sql.BACKFILLED_ITEM_VECTORS)
    before = trial.before("item_vectors")
    new_rows = [row for row in trial.now("item_vectors") if row not in before]
    assert len(trial.now("item_vectors")) == len(before) + len(added)
    assert {row[3]["listing_id"]: row[2] for row in new_rows} == {
        row[0]: row[3] for row in added
    }
    assert not trial.run(queries.item_vector_backfill)
