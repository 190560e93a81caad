"""Skew-tolerant deduplication for streams in which a row may have very many duplicates.

A plain ``dropDuplicates`` would shuffle all of those duplicates to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_sightings(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Use in update mode.

    Partial aggregation combines duplicates before the shuffle. A key is new as long as all of its
    rows have the same batch timestamp.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped_df.groupBy(*key)
        .agg(is_new, *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


def without_repeats(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key ahead of an aggregation, since Spark allows only one per stream.

    Duplicates are first dropped within each input partition. This doubles the state size, so
    prefer ``first_sightings`` when there is no downstream aggregation.
    """
    partially_deduped_df = stream.withColumn(
        "task", F.spark_partition_id()
    ).dropDuplicates([*key, "task"])
    return partially_deduped_df.drop("task").dropDuplicates(list(key))
