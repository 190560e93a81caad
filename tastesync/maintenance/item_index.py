"""Maintenance jobs for the item index, where missing vectors leave interactions pending."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastesync.encoders.base import Encoder
from tastesync.encoders.embedding import with_image_embedding, with_text_embedding
from tastesync.functions.keys import deterministic_id, all_non_empty
from tastesync.functions.text import word_count
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.operators.joins import flag_members, lookup, anti_join
from tastesync.operators.ranking import first_per_key
from tastesync.scratch import materialize
from tastesync.sources.images import Fetcher
from tastesync.sources.schemas import VECTOR_KEY
from tastesync.sources.tables import Table


def repair_namespaces(index: Table, catalog: DataFrame) -> DataFrame:
    """Move each vector to the namespace of its listing's catalog category (``home``), if unique.

    Returns the misplaced vectors with their ``action``: ``moved``, or ``dropped`` if the id
    conflicts with a vector that is already in the target namespace or is being moved there.
    """
    vectors = index.read()
    target_namespaces = (
        catalog.filter(all_non_empty("listing_id", "category_type"))
        .groupBy("listing_id")
        .agg(F.min("category_type").alias("home"), F.max("category_type").alias("last"))
        .filter(F.col("home") == F.col("last"))
    )
    with_target = lookup(
        vectors.select(*VECTOR_KEY, "metadata.listing_id"),
        target_namespaces,
        ["listing_id"],
    )
    misplaced = with_target.filter(F.col("home") != F.col("namespace")).select(
        *VECTOR_KEY, "home"
    )

    target_key = ["home", "id"]
    movable = anti_join(
        misplaced, vectors.select(*VECTOR_KEY).toDF(*target_key), target_key
    )
    to_move = first_per_key(movable, target_key, ["namespace"])
    action = F.when(F.col("moves"), "moved").otherwise("dropped").alias("action")
    plan = materialize(
        flag_members(misplaced, to_move, VECTOR_KEY, "moves").select(
            *VECTOR_KEY, "home", action
        )
    )

    index.replace(
        vectors.join(plan, list(VECTOR_KEY), "left")
        .filter(~F.col("action").eqNullSafe("dropped"))
        .withColumn("namespace", F.coalesce("home", "namespace"))
    )
    return plan


def backfill_item_vectors(
    index: Table,
    catalog: DataFrame,
    fetcher: Fetcher,
    encoder: Encoder,
    run_time: datetime,
) -> DataFrame:
    """Index listings that have no vector by embedding their image, falling back to their title.

    Returns the new vectors with their ``origin``: ``image`` or ``title``.
    """
    indexed = index.read().select("metadata.listing_id")
    listings = catalog.filter(all_non_empty("category_type", "listing_id"))
    newest_first = [F.desc_nulls_last("created_at")]
    newest_first += map(F.asc_nulls_last, ("category_type", "image_location", "title"))
    missing = anti_join(listings, indexed, ["listing_id"], hot=True)
    missing = first_per_key(missing, ["listing_id"], newest_first)

    image_results = with_image_embedding(missing, "image_location", fetcher, encoder)
    has_image = F.col("outcome") == "ok"
    title_only = image_results.filter(~has_image & (word_count("title") > 0)).drop(
        "embedding"
    )
    title_embeddings = with_text_embedding(
        title_only.withColumn("text", F.col("title")), encoder
    )
    embedded = image_results.filter(has_image).unionByName(
        title_embeddings.drop("text")
    )

    indexed_at = timestamp_ntz_lit(run_time).alias("created_at")
    new_vectors = materialize(
        embedded.select(
            F.col("category_type").alias("namespace"),
            deterministic_id("listing", "listing_id").alias("id"),
            "embedding",
            F.struct("listing_id", "title", "brand", "price", indexed_at).alias(
                "metadata"
            ),
            F.when(has_image, "image").otherwise("title").alias("origin"),
        )
    )
    index.upsert(new_vectors)
    return new_vectors
