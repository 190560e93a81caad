"""Partition sizing for expensive work on small inputs, such as URLs and texts to embed."""

from pyspark.sql import DataFrame


def target_partition_count(df: DataFrame) -> int:
    """Return a partition count large enough to use every core in the cluster.

    Adaptive query execution sizes partitions by bytes and would coalesce this work into a few
    tasks. It does not coalesce a repartition with an explicit partition count.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_if_few_splits(
    df: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Repartition a scan only if it has too few input splits to fully use the cluster."""
    n_partitions = min(
        target_partition_count(df), max_partitions or target_partition_count(df)
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_partitions)
        if df.rdd.getNumPartitions() < min(n_cores, n_partitions)
        else df
    )
