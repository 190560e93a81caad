"""Equi-join helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COL = "_key_hash"


class BucketedKeys(NamedTuple):
    """A scan of a key table that is bucketed by all of its columns."""

    keys: DataFrame
    n_buckets: int


# The right-hand side of a membership test.
KeySet = DataFrame | BucketedKeys


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both shuffles belong
    to the join alone. It skips this optimization when the join shares its partitioning with an
    upstream or downstream aggregation, which is typical for a lookup. Adding a hash of the key to
    the join keys prevents that sharing. Spark still broadcasts the table if it measures it to be
    small enough.
    """
    key_hash = F.xxhash64(*on)
    return (
        rows.withColumn(_KEY_HASH_COL, key_hash)
        .join(table.withColumn(_KEY_HASH_COL, key_hash), [_KEY_HASH_COL, *on], how)
        .drop(_KEY_HASH_COL)
    )


def broadcast_if_small(
    table: DataFrame, row_bytes: Column, max_bytes: int
) -> DataFrame:
    """Add a broadcast hint if the sum of ``row_bytes`` is at most ``max_bytes``.

    This scans the table once. A larger table is returned unchanged and uses a shuffle join.
    """
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total_bytes <= max_bytes else table


def distinct_keys(table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the table's distinct keys. Joining to these avoids shuffling duplicates."""
    return table.select(*on).distinct()


def anti_join(
    rows: DataFrame, table: KeySet, on: Sequence[str], hot: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``table``. Keys containing a null never match.

    The join reuses any existing partitioning on the key. Set ``hot`` if the number of rows per key
    in ``rows`` is unbounded. A bucketed table is not shuffled; ``rows`` is repartitioned to match
    its buckets.
    """
    if isinstance(table, BucketedKeys):
        # The optimizer would push an anti join below the repartition that matches the buckets.
        flagged_df = flag_members(rows, table, on, "_is_member", hot)
        return flagged_df.filter(~F.col("_is_member")).select(*rows.columns)
    join_fn = lookup if hot else DataFrame.join
    return join_fn(rows, distinct_keys(table, on), list(on), "left_anti").select(
        *rows.columns
    )


def flag_members(
    rows: DataFrame, table: KeySet, on: Sequence[str], flag_col: str, hot: bool = False
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's key is in ``table``. See ``anti_join``."""
    join_fn = lookup if hot else DataFrame.join
    rows, keys_df = _sides(rows, table, on, hot)
    flagged_df = join_fn(
        rows, keys_df.withColumn(flag_col, F.lit(True)), list(on), "left"
    )
    return flagged_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def repartition_like(rows: DataFrame, table: KeySet, on: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by key, matching the table's bucket count if it is bucketed."""
    if isinstance(table, BucketedKeys):
        return rows.repartition(table.n_buckets, *on)
    return rows.repartition(*on)


def null_safe_join_condition(
    left_alias: str, right_alias: str, on: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    return reduce(
        and_,
        (
            F.col(f"{left_alias}.{c}").eqNullSafe(F.col(f"{right_alias}.{c}"))
            for c in on
        ),
    )


def _sides(
    rows: DataFrame, table: KeySet, on: Sequence[str], hot: bool
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` and distinct keys of ``table``, including at least those in ``rows``."""
    if not isinstance(table, BucketedKeys):
        return rows, distinct_keys(table, on)
    if not hot:
        return rows.repartition(table.n_buckets, *on), distinct_keys(table.keys, on)
    # A bucket cannot be split across tasks, so deduplicate the keys before probing it.
    probe_keys_df = distinct_keys(rows, on).repartition(table.n_buckets, *on)
    return rows, probe_keys_df.join(distinct_keys(table.keys, on), list(on))
