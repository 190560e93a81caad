"""Synthetic corpus builders and assertion helpers for the text operator tests."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows, to_sorted_rows

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "rank",
    "_rank",
    "_key_hash",
    "document_key",
    "fingerprint",
    "group",
    "line",
    "host",
    "words",
    "token",
    "window",
    "measured",
    "boilerplate",
    "passages",
    "repeats",
    "rewritten",
    "content",
    "start",
    "size",
    "part",
    "payload",
    "toxic",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string, source string", rows)


def with_clashes(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result: pa.Table) -> None:
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"mine"}


def random_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to appear in text from any other seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n_words))


def assert_equals_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, to_sorted_rows(expected))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def components(values: list[int], max_distance: int) -> dict[int, int]:
    """Map each value to the minimum of its connected component, using brute force.

    Two values are adjacent if their Hamming distance is at most ``max_distance``.
    """
    roots = {}
    for root in sorted(set(values)):
        frontier = [] if root in roots else [root]
        while frontier:
            roots[value := frontier.pop()] = root
            neighbors = (
                v for v in values if ((v ^ value) % 2**64).bit_count() <= max_distance
            )
            frontier += {v for v in neighbors if v not in roots}
    return roots
