"""Entry points that replay each streaming job over a directory of stored input tables.

The logs are split by arrival time into ``deliveries`` batches, and the job is restarted for each.
State and tables are written under ``out_dir``, which defaults to a new directory on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tastesync.encoders.token_table import TokenTableEncoder
from tastesync.scratch import new_scratch_path
from tastesync.sources.images import table_fetcher
from tastesync.sources.inputs import Inputs
from tastesync.streaming.activity import CategoryActivity, TrendingItems
from tastesync.streaming.latest import (
    DistinctInteractions,
    LatestQueries,
    UserTastes,
    VectorWaits,
)
from tastesync.streaming.replay import replay
from tastesync.streaming.sync import ItemSync, PhotoSearchSync
from tastesync.streaming.visits import SaveAttribution, UserSessions
from tastesync.sync.sinks import SINK_NAMES, Sinks


def stream_sync_item_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = 2,
    n_shards: int = 8,
) -> DataFrame:
    """Run the item sync on the click and save streams; return one row per published pair."""
    inputs, output_dir = _places(spark, data_dir, out_dir)
    sinks = Sinks.copied(inputs, f"{output_dir}/sinks", *SINK_NAMES)
    return replay(ItemSync(inputs, output_dir, sinks, n_shards), deliveries)


def stream_photo_search_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = 2,
    n_shards: int = 8,
) -> DataFrame:
    """Embed photo searches as they arrive, and add the vectors to their users' collections."""
    inputs, output_dir = _places(spark, data_dir, out_dir)
    sinks = Sinks.copied(inputs, f"{output_dir}/sinks", "user_vectors", "ledger")
    fetcher = table_fetcher(inputs["image_files"])
    encoder = TokenTableEncoder(inputs["encoder_weights"])
    return replay(
        PhotoSearchSync(inputs, output_dir, sinks, fetcher, encoder, n_shards),
        deliveries,
    )


def stream_vector_wait(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = 2,
    n_shards: int = 8,
) -> DataFrame:
    """Buffer each click until its item vector is indexed; return when each pair became ready."""
    return replay(VectorWaits(*_places(spark, data_dir, out_dir), n_shards), deliveries)


def stream_distinct_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain deduplicated interactions with their counts and first and last arrival times."""
    return replay(DistinctInteractions(*_places(spark, data_dir, out_dir)), deliveries)


def stream_latest_queries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain the latest search per user, photo and text, handling out-of-order arrivals."""
    return replay(LatestQueries(*_places(spark, data_dir, out_dir)), deliveries)


def stream_user_taste(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain the mean vector of each user's saved items."""
    return replay(UserTastes(*_places(spark, data_dir, out_dir)), deliveries)


def stream_category_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Count clicks, saves and active users per category and hour."""
    return replay(CategoryActivity(*_places(spark, data_dir, out_dir)), deliveries)


def stream_trending_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Rank the ten items clicked by the most users in each 24-hour sliding window."""
    return replay(TrendingItems(*_places(spark, data_dir, out_dir)), deliveries)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Sessionize each user's clicks and saves, splitting on gaps longer than 30 minutes."""
    return replay(UserSessions(*_places(spark, data_dir, out_dir)), deliveries)


def stream_click_then_save(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Attribute each save to the user's latest click on that item in the preceding 24 hours."""
    return replay(SaveAttribution(*_places(spark, data_dir, out_dir)), deliveries)


def _places(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Inputs, str]:
    return Inputs(spark, data_dir), out_dir or new_scratch_path(spark, "stream")
