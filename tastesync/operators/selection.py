"""Selection of rows by sort position without a full sort (Floyd and Rivest, 1975).

Two pivots from a small sample bracket the requested positions. A single pass materializes the rows
between the pivots and computes exact counts of those before and after. This leaves about an eighth
of the rows, and repeats until the remaining offset is small. Sampling does not affect correctness:
if the counts show that the pivots missed the requested range, a new sample is drawn.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column
from tastesync.operators.metrics import ObservedMetrics
from tastesync.operators.ordered import rows_between
from tastesync.scratch import materialize

SAMPLE_SIZE = 1024


def select_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    start: int,
    stop: int,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows at positions ``[start, stop)``, in sort order.

    The ``order`` columns must form a unique key. They are sorted ascending, with nulls first.
    """
    sort_key = F.struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(order))
    )
    for seed in count():
        if start <= max(sample_size, stop - start):
            break
        key_metrics = ObservedMetrics(
            df.select(sort_key.alias("key")), n_rows=F.count("*")
        )
        sample = materialize(
            key_metrics.rows.orderBy(F.xxhash64(F.lit(seed), "key")).limit(sample_size)
        )
        n_rows = key_metrics["n_rows"]
        if start >= n_rows:
            return df.limit(0)

        # Four times the maximum standard deviation of a position within the sample.
        margin = 2 * math.sqrt(sample_size)
        lower_pivot = _pivot(sample, math.floor(start / n_rows * sample_size - margin))
        upper_pivot = _pivot(
            sample, math.ceil(min(stop / n_rows, 1) * sample_size + margin)
        )
        side = F.col("_side")
        side_metrics = ObservedMetrics(
            df.withColumn(
                "_side",
                F.when(sort_key < lower_pivot, -1).when(sort_key > upper_pivot, 1),
            ),
            n_before=F.count_if(side < 0),
            n_after=F.count_if(side > 0),
        )
        candidates_df = materialize(
            side_metrics.rows.filter(side.isNull()).drop("_side")
        )
        n_before = side_metrics["n_before"]
        n_after = side_metrics["n_after"]
        if n_before + n_after == 0:
            break
        if n_before <= start and min(stop, n_rows) <= n_rows - n_after:
            df = candidates_df
            start = start - n_before
            stop = stop - n_before

    # Spark handles a small limit with a top-K heap per task. A large range must not be shuffled
    # into a single task.
    if stop <= 2 * sample_size:
        return df.orderBy(*order).offset(start).limit(stop - start)
    return rows_between(df, order, start, stop)


def _pivot(sample: DataFrame, position: int) -> Column:
    """Return the sorted sample's key at ``position``, or null (unbounded) if out of range."""
    return (
        sample.orderBy("key")
        .offset(max(position, 0))
        .limit(int(position >= 0))
        .scalar()
    )
