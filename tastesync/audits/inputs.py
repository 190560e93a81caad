"""Data quality checks for the sync's input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty, all_non_empty
from tastesync.operators.counts import count_by_key
from tastesync.plans.interactions import with_ids
from tastesync.sources.schemas import USER_ITEM_KEY

# Input table -> (expected key columns, column that should be functionally dependent on the key).
EXPECTED_KEYS = {
    "click_out": (USER_ITEM_KEY, "point_id"),
    "saved": (USER_ITEM_KEY, "point_id"),
    "serving": (USER_ITEM_KEY, "point_id"),
    "image_rows": (USER_ITEM_KEY, "image_location"),
    "item_catalog": (("id",), "category_type"),
    "item_vectors": (("id",), "namespace"),
}


def profile_key_quality(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row counting rows, duplicates, missing keys, distinct keys and conflicting keys."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_stats = distinct_rows.groupBy(*key_cols).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.min(value_col) != F.max(value_col)).alias("conflicting"),
    )
    has_key = all_non_empty(*key_cols)
    return key_stats.agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("n_repeats"),
        F.sum(F.when(~has_key, F.col("rows"))).alias("n_missing_key"),
        F.count_if(has_key).alias("n_keys"),
        F.count_if(has_key & F.col("conflicting")).alias("n_conflicts"),
    ).fillna(0)


def vector_coverage(catalog: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Count, per category, the listings that have a vector and the vectors that match no listing."""
    listing_key = ("category", "listing_id")
    listing_counts = count_by_key(
        listing_key,
        catalogued=catalog.select("category_type", null_if_empty("listing_id")).toDF(
            *listing_key
        ),
        vectors=item_vectors.select(
            "namespace", null_if_empty("metadata.listing_id")
        ).toDF(*listing_key),
    )
    in_catalog = F.col("listing_id").isNotNull() & (F.col("catalogued") > 0)
    return (
        listing_counts.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count_if(in_catalog).alias("n_listings"),
            F.count_if(in_catalog & (F.col("vectors") > 0)).alias("n_covered"),
            F.sum("vectors").alias("n_vectors"),
            F.sum(F.when(in_catalog, 0).otherwise(F.col("vectors"))).alias(
                "n_unmatched"
            ),
        )
        .withColumn("coverage", F.try_divide("n_covered", "n_listings"))
    )


def key_collisions(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the pairs whose concatenated user and item ids collide with those of another pair.

    A pair is ``hidden`` if a job comparing concatenated keys would wrongly treat it as processed.
    """
    pairs = count_by_key(
        USER_ITEM_KEY, logged=with_ids(log), recorded=with_ids(ledger)
    ).withColumns(
        {"joined_key": F.concat(*USER_ITEM_KEY), "in_ledger": F.col("recorded") > 0}
    )
    # A concatenated key has fewer split points than characters, which bounds the partition size.
    key_window = Window.partitionBy("joined_key")
    return pairs.select(
        *USER_ITEM_KEY,
        "joined_key",
        F.count("*").over(key_window).alias("n_pairs"),
        "in_ledger",
        (~F.col("in_ledger") & F.bool_or("in_ledger").over(key_window)).alias("hidden"),
    ).filter(F.col("n_pairs") > 1)
