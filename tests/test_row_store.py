import json
from collections import Counter
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tastesync.loads import queries, sql
from tastesync.sources.calls import RejectedError, RetryPolicy
from tastesync.sources.row_store import load_rows
from tastesync.sources.schemas import USER_ITEM_KEY
from tastesync.sync.sinks import Sinks
from tests.support.compare import assert_matches_sql, assert_rows, counted_jobs
from tests.support.doubles import CallLog, SqliteServingTable
from tests.support.tables import read_rows


def offers(spark, n_rows, invalid_fraction):
    """Build a skewed DataFrame in which a third of the rows belong to one user."""
    row_id = F.col("id")
    return spark.range(n_rows).select(
        F.when(row_id % 3 == 0, 0)
        .otherwise(row_id % 997)
        .cast("string")
        .alias("user_id"),
        row_id.cast("string").alias("item_id"),
        F.when(row_id % 100 >= 100 * invalid_fraction, "point").alias("point_id"),
    )


def store_refusing_nulls(log):
    @contextmanager
    def connect():
        stored_ids, batch_sizes = [], []

        def upsert(rows):
            batch_sizes.append(len(rows))
            assert len({row["user_id"] for row in rows}) == 1
            if not all(row["point_id"] for row in rows):
                raise RejectedError("no point")
            stored_ids.extend(int(row["item_id"]) for row in rows)

        yield SimpleNamespace(upsert=upsert, insert=lambda row: upsert([row]))
        log.note(TaskContext.get().partitionId(), stored_ids, batch_sizes)

    return connect


def test_job_count_does_not_scale_with_rejected_rows(spark, tmp_path_factory):
    n_jobs = []
    for n_rows, invalid_fraction in ((1000, 0), (100_000, 0.1)):
        log = CallLog(tmp_path_factory.mktemp("calls"))
        with counted_jobs(spark) as jobs:
            outcomes_df = load_rows(
                offers(spark, n_rows, invalid_fraction),
                USER_ITEM_KEY,
                store_refusing_nulls(log),
            )
        n_jobs.append(len(jobs))
    assert 0 < n_jobs[1] <= n_jobs[0] + 1 < 15

    _, stored_ids, batch_sizes = zip(*log.read())
    assert sorted(sum(stored_ids, [])) == [n for n in range(100_000) if n % 100 >= 10]
    assert max(map(len, stored_ids)) < 0.4 * 90_000
    assert (
        max(map(max, batch_sizes)) == 100
        and sum(map(len, batch_sizes)) <= 100_000 + 997 + 334
    )
    rejected_df = (
        outcomes_df.filter("outcome = 'invalid'").groupBy("point_id", "reason").count()
    )
    assert_rows(rejected_df, [(None, "no point", 10_000)])


def test_task_upserts_full_batches_in_key_order(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    log = CallLog(tmp_path)
    df = offers(spark, 3000, 0)

    @contextmanager
    def connect():
        batches = []
        yield SimpleNamespace(upsert=batches.append)
        log.note(
            [
                [[row[name] for name in USER_ITEM_KEY] for row in batch]
                for batch in batches
            ]
        )

    load_rows(df, USER_ITEM_KEY, connect, call_size=30)
    batches_by_task = [batches for (batches,) in log.read()]
    assert all(batches == sorted(batches) for batches in batches_by_task)
    keys_by_user = groupby(
        sorted(map(list, df.select(*USER_ITEM_KEY).collect())), itemgetter(0)
    )
    expected = [list(batch) for _, keys in keys_by_user for batch in batched(keys, 30)]
    assert sorted(sum(batches_by_task, [])) == expected


def test_database_load_matches_sql(spark, any_dir, tmp_path):
    existing_rows = read_rows(any_dir, "serving")
    store = SqliteServingTable(
        tmp_path / "serving.db", "coalesce(point_id, '') <> ''", existing_rows
    )
    outcomes_df = queries.serving_client_load(
        spark, any_dir, store.connect, store.read, str(tmp_path)
    )
    assert_matches_sql(outcomes_df, sql.CLIENT_LOAD_OUTCOMES, any_dir)

    rows = outcomes_df.collect()
    rejected_keys = {row[:2] for row in rows if row.outcome in ("invalid", "exists")}
    rejects = Sinks.at(spark, str(tmp_path)).rejects.read().collect()
    assert {
        tuple(json.loads(row.record).values())[:2] for row in rejects
    } == rejected_keys
    assert {row.reason[:9] for row in rejects} == {"CHECK con", "the table"}
    input_counts = Counter(row.user_id for row in rows)
    written_counts = input_counts - Counter(user for user, _ in rejected_keys)
    report_df = spark.read.parquet(f"{tmp_path}/rows_written")
    assert_rows(
        report_df, [(user, n, written_counts[user]) for user, n in input_counts.items()]
    )


def test_store_outage_raises_instead_of_rejecting_rows(spark):
    def connect():
        raise ConnectionRefusedError

    with pytest.raises(Exception, match="StoreUnavailable"):
        load_rows(
            offers(spark, 10, 0),
            USER_ITEM_KEY,
            connect,
            retries=RetryPolicy(1, cool_down=0),
        )
