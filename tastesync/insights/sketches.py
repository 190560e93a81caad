"""Approximate traffic statistics computed from mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import all_non_empty
from tastesync.functions.time import week_start
from tastesync.operators.joins import lookup

# With 2^14 registers, a sketch takes at most about 8 KB and has a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# Tracking this many items per possible heavy hitter keeps the error of the frequent-items sketch
# below 5% of a heavy hitter's row count.
TRACKED_ITEMS_PER_HEAVY_HITTER = 50

# Number of intermediate tasks that merge per-partition sketches before the final single-task merge.
MERGE_TASKS = 64


def daily_user_sketches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active ``users`` per ``category_type`` and ``day``."""
    categories = (
        catalog.filter(all_non_empty("category_type"))
        .select(F.col("id").alias("item_id"), "category_type")
        .distinct()
    )
    interactions = log.filter(
        all_non_empty("user_id") & F.col("created_at").isNotNull()
    )
    return (
        lookup(interactions, categories, ["item_id"])
        .groupBy("category_type", F.col("created_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("users"))
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category and week. A null category or week marks a total row."""
    return (
        daily_sketches.withColumn("week_start", week_start("day"))
        .cube("category_type", "week_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"))
    )


def heavy_values(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of a column's non-empty rows.

    Scans the input once and shuffles only sketches, whose size depends on ``min_share``.
    Spark limits a sketch to one million items, so ``min_share`` cannot be below 0.005%.
    """
    values = df.unpivot([], list(columns), "key_column", "key_value").filter(
        all_non_empty("key_value")
    )
    max_items_tracked = math.ceil(TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key_value"), F.lit(max_items_tracked)
    )
    partial_sketches = (
        values.withColumn("merge_task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("key_column", "merge_task")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
    )
    merged = partial_sketches.groupBy("key_column").agg(
        F.call_function("approx_top_k_combine", F.col("sketch")).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    # There are at most 1 / min_share heavy hitters; double that to allow for estimation error.
    k = F.lit(math.ceil(2 / min_share))
    top_k = F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), k))
    estimates = merged.select(
        "key_column", top_k.alias("key_value", "n_rows"), "n_total"
    )
    return estimates.filter(F.col("n_rows") >= F.col("n_total") * min_share)
