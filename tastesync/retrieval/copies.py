"""Prune items with duplicate vectors, which every nearby query would otherwise have to score.

Ties are broken by the smallest item key, so most duplicates can never rank in any query's top
``count``. Both functions drop only those duplicates, so search results are unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import fingerprint
from tastesync.operators.crowding import CrowdedKeys
from tastesync.operators.joins import lookup, anti_join
from tastesync.operators.ranking import top_n_per_key
from tastesync.scratch import materialize

_DUPLICATE_KEY = ["original", "scope"]


def prune_duplicates_for_single_skip(items: DataFrame, count: int) -> DataFrame:
    """Keep up to ``2 * count`` duplicates of each vector, with at most ``count`` per tag.

    Valid for queries that skip at most one tag. Only vectors that occur more than ``count`` times
    are shuffled.
    """
    fingerprinted = items.withColumn("original", fingerprint("vector"))
    rare, frequent = CrowdedKeys(_DUPLICATE_KEY, count, fingerprinted).split(
        fingerprinted
    )
    top_per_tag = top_n_per_key(
        frequent, [*_DUPLICATE_KEY, "tag"], ["item"], count, "copy_no"
    )
    top_per_vector = top_n_per_key(
        top_per_tag, _DUPLICATE_KEY, ["item"], 2 * count, "copy_no"
    ).drop("copy_no")
    return rare.unionByName(top_per_vector).select(*items.columns)


def thinned_for_exclusions(
    items: DataFrame, count: int, excluded: DataFrame
) -> DataFrame:
    """Keep each vector's duplicates, in key order, up to the ``count``-th that no query excludes.

    Use this for queries with ``excluded`` tags.
    """
    fingerprinted = items.withColumn("original", fingerprint("vector"))
    never_excluded = anti_join(
        fingerprinted.drop("vector"), excluded, ["tag"], hot=True
    )
    ranked = top_n_per_key(never_excluded, _DUPLICATE_KEY, ["item"], count, "copy_no")
    cutoffs = ranked.filter(F.col("copy_no") == count).select(
        *_DUPLICATE_KEY, F.col("item").alias("last")
    )
    with_cutoff = lookup(fingerprinted, materialize(cutoffs), _DUPLICATE_KEY, "left")
    return with_cutoff.filter(F.col("item") <= F.coalesce("last", "item")).select(
        *items.columns
    )
