"""Ordered prefix scans over groups of any size.

A regular window function processes each group in a single task. These operators instead
range-partition the data into roughly equal parts, scan each partition independently, and then
combine the result with a carry-in aggregate of the preceding rows of the partition's first group.
``order_by`` must be unique within a group. An empty ``group_cols`` scans the whole DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column
from tastesync.operators.joins import null_safe_join_condition
from tastesync.scratch import checkpoint

_RANGE_COL = "_range"
_POSITION_COL = "_place"
_GLOBAL_GROUP_COL = "_whole_table"


class _ScanAggregator(NamedTuple):
    """Defines how a scan aggregates values within and across range partitions."""

    of_range: Callable[[str], Column]
    in_order: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int


_SUM = _ScanAggregator(
    of_range=F.sum,
    in_order=F.sum,
    combine=lambda carry, local: F.coalesce(carry + local, carry, local),
    last_row=Window.currentRow,
)
_LATEST = _ScanAggregator(
    of_range=lambda name: F.max_by(
        name, F.when(F.col(name).isNotNull(), F.col(_POSITION_COL))
    ),
    in_order=lambda name: F.last(name, ignorenulls=True),
    combine=lambda carry, local: F.coalesce(local, carry),
    last_row=-1,
)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: Column,
) -> DataFrame:
    """Add a column per keyword with its cumulative sum, including the current row."""
    return _scan(df, group_cols, order_by, values, _SUM)


def previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **values: Column,
) -> DataFrame:
    """Add a column per keyword with its last non-null value among the group's preceding rows."""
    return _scan(df, group_cols, order_by, values, _LATEST)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add the zero-based row number within each group as ``output_col``."""
    partitioned_df = _cut_into_ranges(df, group_cols, order_by, {})
    group_cols = list(group_cols) or [_GLOBAL_GROUP_COL]
    segment_cols = [_RANGE_COL, *group_cols]
    # Position ids are consecutive within a partition, so one offset per (partition, group) segment
    # converts them to row numbers.
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(_RANGE_COL)
    )
    offsets_df = (
        partitioned_df.groupBy(*segment_cols)
        .agg(F.count("*").alias("_size"), F.min(_POSITION_COL).alias("_first"))
        .select(
            *segment_cols,
            (cumulative_size - F.col("_size") - F.col("_first")).alias("_offset"),
        )
    )
    joined_df = partitioned_df.alias("own").join(
        offsets_df.alias("piece"),
        null_safe_join_condition("own", "piece", segment_cols),
    )
    return joined_df.select(
        *(F.col(f"own.{column}") for column in df.columns if column != output_col),
        (F.col(_POSITION_COL) + F.col("_offset")).alias(output_col),
    )


def rows_between(
    df: DataFrame, order_by: Sequence[ColumnOrName], start: int, stop: int
) -> DataFrame:
    """Return the rows at positions ``[start, stop)``, in sort order.

    Only one count per partition is collected, so a large offset costs no more than a small one.
    """
    partitioned_df = _cut_into_ranges(df, [], order_by, {})
    partition_stats = sorted(
        partitioned_df.groupBy(_RANGE_COL)
        .agg(F.min(_POSITION_COL), F.count("*"))
        .collect()
    )

    def is_at_or_after(position: int) -> Column:
        for _, first_id, n_rows in partition_stats:
            if position < n_rows:
                return F.col(_POSITION_COL) >= first_id + position
            position -= n_rows
        return F.lit(False)

    return partitioned_df.filter(is_at_or_after(start) & ~is_at_or_after(stop)).select(
        *df.columns
    )


def chunks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    entry: ColumnOrName,
    chunk_size: int,
) -> DataFrame:
    """Split each group into consecutive arrays of ``chunk_size`` entries; the last may be shorter.

    Returns the group columns, a zero-based ``chunk_no`` and ``entries``.
    """
    if chunk_size < 1:
        raise ValueError("a chunk holds at least one entry")
    indexed_entry = F.struct("_position", as_column(entry).alias("entry"))
    return (
        number_rows(df, group_cols, order_by, "_position")
        .groupBy(
            *group_cols,
            F.floor(F.col("_position") / chunk_size).cast("int").alias("chunk_no"),
        )
        .agg(F.sort_array(F.collect_list(indexed_entry))["entry"].alias("entries"))
    )


def _cut_into_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> DataFrame:
    """Range-partition and sort ``df``, adding ``values`` and the partition and position ids.

    Range bounds are sampled, so the result is checkpointed to give all consumers the same bounds.
    """
    return checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                **values,
                _GLOBAL_GROUP_COL: F.lit(True),
                _RANGE_COL: F.spark_partition_id(),
                _POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Mapping[str, Column],
    aggregator: _ScanAggregator,
) -> DataFrame:
    partitioned_df = _cut_into_ranges(df, group_cols, order_by, values)
    group_cols = list(group_cols) or [_GLOBAL_GROUP_COL]
    segment_cols = [_RANGE_COL, *group_cols]

    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_df = (
        partitioned_df.groupBy(*segment_cols)
        .agg(*(aggregator.of_range(name).alias(name) for name in values))
        .select(
            *segment_cols,
            F.row_number().over(group_window).alias("_nth_range"),
            *(
                aggregator.in_order(name).over(preceding_window).alias(name)
                for name in values
            ),
        )
        .filter(F.col("_nth_range") > 1)
    )

    local_window = Window.partitionBy(*segment_cols).orderBy(_POSITION_COL)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, aggregator.last_row
    )
    scanned_df = partitioned_df.withColumns(
        {name: aggregator.in_order(name).over(local_window) for name in values}
    )

    # Only a partition's first group can start in an earlier partition, so at most one row per
    # partition is broadcast.
    joined_df = scanned_df.alias("own").join(
        F.broadcast(carry_df.alias("earlier")),
        null_safe_join_condition("own", "earlier", segment_cols),
        "left",
    )
    return joined_df.select(
        *(F.col(f"own.{name}") for name in df.columns if name not in values),
        *(
            aggregator.combine(F.col(f"earlier.{c}"), F.col(f"own.{c}")).alias(c)
            for c in values
        ),
    )
