import pytest
from pyspark.sql import functions as F

from tastesync.operators import metrics, selection
from tastesync.operators.metrics import ObservedMetrics
from tastesync.operators.selection import select_rows
from tastesync.plans import queries, sql
from tastesync.scratch import materialize
from tests.support.compare import assert_matches_sql, counted_jobs

N_ROWS = 60_000


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame in which a third of the rows have a null user."""
    user = F.when(F.col("id") % 3 > 0, F.pmod(F.hash("id"), F.lit(500)).cast("string"))
    return spark.range(N_ROWS).select(user.alias("user"), "id")


@pytest.fixture(scope="module")
def in_order(rows):
    return sorted(rows.collect(), key=lambda row: (row.user or "", row.id))


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 50), (19_980, 20_030), (59_990, 60_040), (60_000, 60_010), (30_000, 40_000)],
)
def test_row_range_matches_brute_force(rows, in_order, start, stop):
    assert (
        select_rows(rows, ["user", "id"], start, stop).collect() == in_order[start:stop]
    )


def test_deep_pagination_materializes_only_nearby_rows(rows, in_order, monkeypatch):
    materialized = []
    monkeypatch.setattr(selection, "rows_between", None)
    monkeypatch.setattr(
        selection,
        "materialize",
        lambda rows: materialized.append(materialize(rows)) or materialized[-1],
    )
    assert (
        select_rows(rows, ["user", "id"], 41_000, 41_100).collect()
        == in_order[41_000:41_100]
    )
    assert sum(df.count() for df in materialized) < N_ROWS / 4


def test_retries_when_pivots_miss_requested_range(rows, in_order, monkeypatch):
    original_pivot = selection._pivot
    offsets = [300, 300, -300, -300]

    def shifted_pivot(sample, position):
        return original_pivot(sample, position + (offsets.pop() if offsets else 0))

    monkeypatch.setattr(selection, "_pivot", shifted_pivot)
    assert (
        select_rows(rows, ["user", "id"], 30_000, 30_010).collect()
        == in_order[30_000:30_010]
    )


def test_middle_log_page_matches_sql(spark, any_dir):
    assert_matches_sql(
        queries.interaction_log_page(spark, any_dir), sql.MIDDLE_LOG_PAGE, any_dir
    )


@pytest.mark.parametrize("is_written", [True, False])
def test_observed_metric_triggers_job_only_if_not_materialized(
    spark, monkeypatch, is_written
):
    observed = ObservedMetrics(spark.range(10), total=F.sum("id"))
    if is_written:
        materialize(observed.rows)
    else:
        monkeypatch.setattr(metrics, "_PATIENCE_SECONDS", 0)
    with counted_jobs(spark) as jobs:
        assert observed["total"] == 45
    assert bool(jobs) != is_written
