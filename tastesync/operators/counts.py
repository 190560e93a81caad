"""Per-key row counts across multiple DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def count_by_key(key_cols: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return one row per key found in any input, with a count column named after each keyword.

    This needs a single shuffle, whereas outer joins would need one per input.
    """
    tagged_df = union_all(
        df.select(*key_cols, F.lit(i).alias("_table"))
        for i, df in enumerate(dfs.values())
    )
    counts = (
        F.count_if(F.col("_table") == i).alias(name) for i, name in enumerate(dfs)
    )
    return tagged_df.groupBy(*key_cols).agg(*counts)
