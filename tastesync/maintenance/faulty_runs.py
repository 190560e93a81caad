"""Roll back or repair the data that faulty sync runs wrote to the three sinks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import null_if_empty, all_non_empty
from tastesync.functions.metadata import upsert_metadata_entries
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.operators.counts import count_by_key, union_all
from tastesync.operators.joins import flag_members, distinct_keys, lookup, anti_join
from tastesync.plans.datasets import deduplicate_by_point
from tastesync.plans.interactions import with_ids
from tastesync.scratch import materialize
from tastesync.sources.schemas import (
    ITEM_METADATA,
    USER_ITEM_KEY,
    SERVING,
    USER_POINT_KEY,
    VECTOR_KEY,
)
from tastesync.sync.sinks import Sinks

_SERVING_COLUMNS = SERVING.names


def roll_back(sinks: Sinks, since: datetime) -> DataFrame:
    """Delete rows the ledger records as published at or after ``since``, so they are republished.

    A vector or serving row is retained if a ledger row with an older or null timestamp references
    it. Returns per-user counts of rows deleted from each sink and of user-item pairs that are
    pending again.
    """
    vectors = sinks.user_vectors.read()
    ledger = sinks.ledger.read()
    serving = sinks.serving.read()
    is_reverted = F.coalesce(
        F.col("created_at") >= timestamp_ntz_lit(since), F.lit(False)
    )
    ledger_rows = ledger.withColumnRenamed("id", "point_id")
    reverted = ledger_rows.filter(is_reverted)
    retained = ledger_rows.filter(~is_reverted)
    points_to_delete, serving_to_delete = (
        materialize(anti_join(distinct_keys(reverted, key), retained, key))
        for key in (USER_POINT_KEY, _SERVING_COLUMNS)
    )

    retained_serving = lookup(serving, serving_to_delete, _SERVING_COLUMNS, "left_anti")
    processed_pairs = retained.select(*USER_ITEM_KEY).union(
        retained_serving.select(*USER_ITEM_KEY)
    )
    stored_points = vectors.select(*VECTOR_KEY).toDF(*USER_POINT_KEY)
    report = materialize(
        count_by_key(
            ["user_id"],
            n_ledger=reverted,
            n_vectors=lookup(
                stored_points, points_to_delete, USER_POINT_KEY, "left_semi"
            ),
            n_serving=lookup(serving, serving_to_delete, _SERVING_COLUMNS, "left_semi"),
            n_reopened=anti_join(
                distinct_keys(with_ids(reverted), USER_ITEM_KEY),
                processed_pairs,
                USER_ITEM_KEY,
            ),
        )
    )

    # Write the ledger last: a rerun needs it to find the rows to delete from the other sinks.
    sinks.serving.replace(retained_serving)
    keys_to_delete = points_to_delete.toDF(*VECTOR_KEY)
    sinks.user_vectors.replace(
        vectors.join(keys_to_delete, list(VECTOR_KEY), "left_anti")
    )
    sinks.ledger.replace(ledger.filter(~is_reverted))
    return report


def repair_mix_ups(
    sinks: Sinks, interactions: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Correct rows written with another row's item id or vector, and return the changed rows.

    An item id is wrong if the user's point appears in ``interactions`` only under other item ids;
    it is replaced with the smallest of those. A vector is wrong if no item vector with the same id
    matches its embedding or listing id; it is recopied, and its ledger rows get the new listing id.
    Rows missing a user, point or item id are left unchanged, and no rows are added or removed.
    """
    original = sinks.user_vectors.read()
    user_points = original.toDF(*USER_POINT_KEY, "embedding", "metadata").select(
        "*", "metadata.item_id"
    )
    ledger_rows = sinks.ledger.read().withColumnRenamed("id", "point_id")
    serving_rows = sinks.serving.read()
    corrections = materialize(
        _item_corrections(interactions, user_points, ledger_rows, serving_rows)
    )
    vectors = _apply_item_corrections(user_points, corrections)
    sources = materialize(
        _true_sources(
            user_points.filter(all_non_empty(*_SERVING_COLUMNS)), item_vectors
        )
    )
    source = F.col("source")
    needs_recopy = F.col("source").isNotNull()

    vectors = lookup(vectors, sources, USER_POINT_KEY, "left").filter(
        F.col("changed") | needs_recopy
    )
    fields = {
        name: F.when(needs_recopy, source[name]).otherwise(F.col("metadata")[name])
        for name in ITEM_METADATA.names
    }
    metadata = upsert_metadata_entries(vectors, **fields, item_id=F.col("item_id"))
    embedding = F.coalesce(source["embedding"], "embedding")
    vectors = materialize(
        vectors.withColumns({"embedding": embedding, "metadata": metadata})
    )

    ledger = _apply_item_corrections(ledger_rows, corrections)
    old_listing = F.col("listing_id")
    new_listing = F.when(
        needs_recopy & F.col("complete"), source["listing_id"]
    ).otherwise(old_listing)
    is_changed = F.col("changed") | ~new_listing.eqNullSafe(old_listing)
    ledger = lookup(ledger, sources, USER_POINT_KEY, "left")
    ledger = ledger.withColumns({"listing_id": new_listing, "changed": is_changed})
    ledger = materialize(ledger.drop("source"))
    serving = materialize(_apply_item_corrections(serving_rows, corrections))

    # Write the vectors last: a rerun needs them to find the incorrect listing ids in the ledger.
    sinks.serving.replace(serving)
    sinks.ledger.replace(ledger.withColumnRenamed("point_id", "id"))
    repaired = vectors.select(*USER_POINT_KEY, "embedding", "metadata").toDF(
        *original.columns
    )
    sinks.user_vectors.replace(
        anti_join(original, repaired, VECTOR_KEY).unionByName(repaired)
    )

    written = sinks.user_vectors.read().toDF(*USER_POINT_KEY, "embedding", "metadata")
    changed_vectors = written.join(
        vectors.select(*USER_POINT_KEY, "old_item_id"), list(USER_POINT_KEY)
    )
    changed_vectors = changed_vectors.select(
        "*", "metadata.item_id", "metadata.listing_id"
    )
    changed_ledger = _read_back_changed_rows(
        ledger, sinks.ledger.read().withColumnRenamed("id", "point_id")
    )

    def build_report(sink_name: str, df: DataFrame, *extra_cols: str) -> DataFrame:
        common_cols = (
            F.lit(sink_name).alias("sink"),
            *USER_POINT_KEY,
            "old_item_id",
            "item_id",
        )
        return df.select(*common_cols, *extra_cols)

    return (
        build_report("user_vectors", changed_vectors, "listing_id", "embedding")
        .unionByName(build_report("ledger", changed_ledger, "listing_id"), True)
        .unionByName(
            build_report(
                "serving", _read_back_changed_rows(serving, sinks.serving.read())
            ),
            True,
        )
    )


def _read_back_changed_rows(planned: DataFrame, written: DataFrame) -> DataFrame:
    """Return the changed rows found in ``written``, matching whole rows as the table has no key."""
    row = F.struct(*written.columns).alias("row")
    changed = planned.filter("changed").select(row, "old_item_id")
    matched = lookup(changed, written.select(row).distinct(), ["row"])
    return matched.select("row.*", "old_item_id")


def _item_corrections(interactions: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return incorrect (user, item, point) triples with the smallest logged id as ``least_item``."""
    logged = interactions.filter(all_non_empty(*_SERVING_COLUMNS))
    stored = union_all(table.select(*_SERVING_COLUMNS) for table in tables).filter(
        all_non_empty(*_SERVING_COLUMNS)
    )
    unmatched = materialize(anti_join(stored.distinct(), logged, _SERVING_COLUMNS))
    candidates = lookup(
        logged, distinct_keys(unmatched, USER_POINT_KEY), USER_POINT_KEY, "left_semi"
    )
    min_item_ids = candidates.groupBy(*USER_POINT_KEY).agg(
        F.min("item_id").alias("least_item")
    )
    return lookup(unmatched, min_item_ids, USER_POINT_KEY)


def _apply_item_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct ``item_id``, and add ``old_item_id`` and the flags ``complete`` and ``changed``."""
    has_correction = F.col("least_item").isNotNull()
    audit_cols = {
        "old_item_id": F.col("item_id"),
        "complete": all_non_empty(*_SERVING_COLUMNS),
        "changed": has_correction,
    }
    return lookup(df, corrections, _SERVING_COLUMNS, "left").withColumns(
        {
            "item_id": F.when(has_correction, F.col("least_item")).otherwise(
                F.col("item_id")
            ),
            **audit_cols,
        }
    )


def _true_sources(vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Return the correct ``source`` for user vectors that match no item vector with the same id."""
    listing_id = null_if_empty("metadata.listing_id")
    candidates = item_vectors.select("id", "embedding", listing_id)
    candidates = candidates.toDF("point_id", "values", "listed")
    is_match = (F.col("embedding") == F.col("values")) | (listing_id == F.col("listed"))
    mismatched = (
        lookup(vectors, candidates, ["point_id"])
        .groupBy(*USER_POINT_KEY)
        .agg(F.count_if(is_match).alias("n_alike"))
        .filter(F.col("n_alike") == 0)
    )
    return lookup(mismatched, deduplicate_by_point(item_vectors), ["point_id"]).select(
        *USER_POINT_KEY, F.struct("embedding", "metadata.*").alias("source")
    )
