"""Build datasets of pending rows across all users, each with a point id, metadata and a payload.

The payload is a stored embedding, a text or an image.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastesync.functions.keys import deterministic_id
from tastesync.functions.metadata import upsert_metadata_entries
from tastesync.functions.text import word_count
from tastesync.operators.joins import lookup, anti_join
from tastesync.operators.ranking import first_per_key
from tastesync.sources.images import Fetcher, ImageValidator, fetch_images
from tastesync.sources.photo_formats import is_whole_photo
from tastesync.sources.schemas import USER_ITEM_KEY

# Join key from a categorized interaction to its vector. The category is the vector's namespace.
VECTOR_JOIN_KEY = ("category_type", "point_id")


def by_address(item_vectors: DataFrame) -> DataFrame:
    """Rename the item vectors' key columns to match those of the interactions."""
    return item_vectors.withColumnsRenamed(
        {"namespace": "category_type", "id": "point_id"}
    )


def deduplicate_by_point(item_vectors: DataFrame) -> DataFrame:
    """Return one vector per ``point_id``, keeping the one whose namespace sorts first."""
    return first_per_key(item_vectors, ["id"], ["namespace"]).withColumnRenamed(
        "id", "point_id"
    )


def point_embeddings(item_vectors: DataFrame) -> DataFrame:
    return deduplicate_by_point(item_vectors).select("point_id", "embedding")


def with_stored_vector(pairs: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Add each pair's ``embedding`` and ``metadata``, with its user and item ids in the metadata.

    Pairs with no vector matching their category and point id are dropped.
    """
    return _with_owner_metadata(
        lookup(pairs, by_address(item_vectors), VECTOR_JOIN_KEY)
    )


def with_point_vector(pairs: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Like ``with_stored_vector``, for pairs that have a point id but no category."""
    return _with_owner_metadata(
        lookup(pairs, deduplicate_by_point(item_vectors), ["point_id"])
    )


def as_points(df: DataFrame, kind: str, point_id: Column | None = None) -> DataFrame:
    """Add a new ``point_id`` and a ``metadata`` struct of the original columns to each row.

    The id is derived from the row, so a rerun overwrites its vectors instead of adding
    duplicates. Pass ``point_id=F.uuid()`` for random ids.
    """
    if point_id is None:
        point_id = deterministic_id(kind, *df.columns)
    return df.withColumns({"point_id": point_id, "metadata": F.struct(*df.columns)})


def text_points(df: DataFrame, word_threshold: int) -> DataFrame:
    """Convert rows with more than ``word_threshold`` words of text to points, adding ``n_words``."""
    points = as_points(df, "text").withColumn("n_words", word_count("text"))
    return points.filter(F.col("n_words") > word_threshold)


def image_points(
    df: DataFrame,
    serving: DataFrame,
    fetcher: Fetcher,
    is_image: ImageValidator = is_whole_photo,
) -> DataFrame:
    """Convert unserved rows whose image can be fetched to points, with the image as ``content``.

    Pairs already in the serving table are filtered out before anything is downloaded.
    """
    unserved = as_points(anti_join(df, serving, USER_ITEM_KEY, hot=True), "image")
    images = fetch_images(unserved.select("image_location"), fetcher, is_image)
    valid_images = images.filter(F.col("outcome") == "ok").select("url", "content")
    return lookup(
        unserved,
        valid_images.withColumnRenamed("url", "image_location"),
        ["image_location"],
    )


def _with_owner_metadata(df: DataFrame) -> DataFrame:
    owner_entries = {name: F.col(name) for name in USER_ITEM_KEY}
    return df.withColumn("metadata", upsert_metadata_entries(df, **owner_entries))
