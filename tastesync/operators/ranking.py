"""Top-N selection per key and pagination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName
from tastesync.operators.selection import select_rows


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a skewed key shuffles at most
    ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Null keys are grouped like any other value."""
    return top_n_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def page(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    page_size: int | None,
    page_number: int = 0,
) -> DataFrame:
    """Return the zero-based page ``page_number``, or all rows if ``page_size`` is None or 0.

    ``order_by`` must be unique and ascending.
    """
    if not page_size:
        return df
    if page_size < 0 or page_number < 0:
        raise ValueError("the page size and the page number cannot be negative")
    return select_rows(
        df, order_by, page_number * page_size, (page_number + 1) * page_size
    )
