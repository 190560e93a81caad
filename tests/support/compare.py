"""Helpers for comparing Spark results with DuckDB output and expected rows."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


class Scan(NamedTuple):
    """Metrics for one file scan. ``above`` lists its ancestor plan node names, nearest first."""

    path: str
    n_files: int
    n_rows: int
    above: list[str]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples of plain Python values in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(tuple(row.values()) for row in table.to_pylist())


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual = to_sorted_rows(result)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert _close(
            got, wanted
        ), f"{got} is not {wanted} ({len(actual)}, {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString(), (df.dtypes, schema)
    assert_rows(df, to_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def file_scans(df: DataFrame) -> list[Scan]:
    """Run the query and return metrics for every file scan in its final plan."""

    def find_scans(node, ancestors: list[str]) -> Iterator[Scan]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            counts = (
                node.metrics().apply(name).value()
                for name in ("numFiles", "numOutputRows")
            )
            yield Scan(
                node.relation().location().rootPaths().head().toString(),
                *counts,
                ancestors,
            )
        elif node_type == "AdaptiveSparkPlanExec":
            yield from find_scans(node.executedPlan(), ancestors)
        elif node_type.endswith("QueryStageExec"):
            yield from find_scans(node.plan(), ancestors)
        for i in range(node.children().size()):
            yield from find_scans(
                node.children().apply(i), [node.nodeName(), *ancestors]
            )

    df.collect()
    return list(find_scans(df._jdf.queryExecution().executedPlan(), []))


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def parametrize_by_job(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test over ``(job, sql)`` cases."""
    return pytest.mark.parametrize(
        ("job", "sql"), cases, ids=[job.__name__ for job, _ in cases]
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (repr(_without_floats(row)), repr(row)))


def _without_floats(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [_without_floats(element) for element in value]
    return None if isinstance(value, float) else value


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _close(list(got.items()), list(wanted.items()))
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    return got == wanted
