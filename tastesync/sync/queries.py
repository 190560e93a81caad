"""The syncs over a folder of input tables.

They publish to copies of the folder's sinks under ``out_dir``, by default a new folder on shared
storage, and return what they read back from those copies.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastesync.encoders.base import Encoder
from tastesync.encoders.token_table import TokenTableEncoder
from tastesync.functions.time import timestamp_ntz_lit
from tastesync.operators.counts import union_all
from tastesync.plans.interactions import pending_pairs, read_interaction_log, with_ids
from tastesync.plans.searches import pending_queries
from tastesync.scratch import new_scratch_path
from tastesync.sources.calls import RetryPolicy
from tastesync.sources.images import Fetcher, table_fetcher
from tastesync.sources.inputs import Inputs
from tastesync.sources.schemas import USER_ITEM_KEY, USER_QUERY_KEY
from tastesync.sources.shards import ShardedVectors
from tastesync.sources.vector_store import WriterFactory, Lookup, make_vector_fetcher
from tastesync.sync.delta import DeltaSync
from tastesync.sync.jobs import (
    ItemSyncResult,
    sync_item_photos,
    sync_items,
    sync_query_texts,
)
from tastesync.sync.publisher import Publisher, PublishingStopped, SinkWriteEvent
from tastesync.sync.readback import published_items, published_queries
from tastesync.sync.sinks import SINK_NAMES, Sinks, count_rows_per_user

RUN_TIME = datetime(2025, 3, 1)
EARLIER_RUN_TIMES = (
    datetime(2025, 2, 15),
    datetime(2025, 2, 22),
    datetime(2025, 2, 28),
)


def sync_item_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the vector of every newly clicked or saved item; one row per published pair."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    _sync_items(inputs, publisher := Publisher(sinks, run_time))
    return published_items(sinks, publisher.delivered).select(
        *USER_ITEM_KEY, "point_id", "listing_id", "embedding", "created_at"
    )


def sync_first_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build all three sinks from the full logs when none exists yet."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.at(spark, out_dir or new_scratch_path(spark, "sinks"))
    _sync_items(inputs, publisher := Publisher(sinks, run_time))
    published = published_items(sinks, publisher.delivered)
    return published.select(*USER_ITEM_KEY, "point_id", "listing_id", "embedding")


def sync_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stop an item sync after its first write and its second, restarting it each time.

    Returns each user's row counts in the final sinks, which equal those of an unbroken run.
    """
    inputs = Inputs(spark, data_dir)
    folder = out_dir or new_scratch_path(spark, "sinks")
    for stop_after in ("user_vectors", "ledger", None):
        sinks = Sinks.copied(inputs, folder, *SINK_NAMES)
        with suppress(PublishingStopped):
            _sync_items(inputs, Publisher(sinks, run_time, stop_after))
    return count_rows_per_user(
        sinks.user_vectors.read(), sinks.ledger.read(), sinks.serving.read()
    )


def sync_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_time: datetime = datetime(2025, 2, 1),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync what had arrived before ``first_run_time``, then everything, then everything again.

    Returns each published pair with the ``run_no`` that published it.
    """
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    cutoff = timestamp_ntz_lit(first_run_time)
    runs = [
        sync_items(
            read_interaction_log(inputs).filter(F.col("received_at") < cutoff),
            inputs["item_catalog"].filter(F.col("created_at") < cutoff),
            inputs["item_vectors"].filter(F.col("metadata.created_at") < cutoff),
            Publisher(sinks, first_run_time),
        ),
        _sync_items(inputs, Publisher(sinks, run_time)),
        _sync_items(inputs, Publisher(sinks, run_time)),
    ]
    return union_all(
        run.batch.select(
            *USER_ITEM_KEY, "point_id", "listing_id", F.lit(run_no).alias("run_no")
        )
        for run_no, run in enumerate(runs, 1)
    )


def sync_delta_waitlist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    earlier_runs: Sequence[datetime] = EARLIER_RUN_TIMES,
    n_shards: int = 2,
) -> DataFrame:
    """Sync each run's new rows alone, with a waiting list; the log of all changes of state.

    There is a run at each of the earlier times, and a last one for all rows that are left.
    """
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    sync = DeltaSync(spark, f"{sinks.folder}/waitlist", n_shards)
    for run_no, run_time in enumerate([*earlier_runs, RUN_TIME], 1):
        new_rows = (
            table.filter(_assign_run_number(F.col(arrival), earlier_runs) == run_no)
            for table, arrival in (
                (read_interaction_log(inputs), "received_at"),
                (inputs["item_catalog"], "created_at"),
                (inputs["item_vectors"], "metadata.created_at"),
            )
        )
        sync.run(run_no, *new_rows, Publisher(sinks, run_time))
    return sync.state_changes()


def sync_sharded_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, id_buckets: int = 4
) -> DataFrame:
    """Shard the item vectors by category and id, and sync from the shards that are needed."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    shards = ShardedVectors(spark, f"{sinks.folder}/item_vectors", id_buckets)
    shards.add(inputs["item_vectors"], delivery=1)
    publisher = Publisher(sinks, RUN_TIME)
    sync_items(
        read_interaction_log(inputs), inputs["item_catalog"], shards.fetch, publisher
    )
    return published_items(sinks, publisher.delivered).select(
        *USER_ITEM_KEY, "point_id", "listing_id", "embedding", "created_at"
    )


def backlog_after_indexed_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key_buckets: int = 8
) -> DataFrame:
    """Sync items against bucketed indexes of the sinks' keys; all work that is left afterwards.

    Returns the ``feed``, the ``user_id`` and the ``source_id``, which is an item's or a query's.
    """
    inputs = Inputs(spark, data_dir)
    sinks = replace(Sinks.copied(inputs, out_dir, *SINK_NAMES), key_buckets=key_buckets)
    _sync_items(inputs, Publisher(sinks, RUN_TIME))

    done = (sinks.keys(sink, USER_ITEM_KEY) for sink in ("ledger", "serving"))
    pairs = pending_pairs(
        with_ids(read_interaction_log(inputs)), inputs["item_catalog"], *done
    )
    feeds = {"interactions": pairs.select(*USER_ITEM_KEY)}
    processed = sinks.keys("ledger", USER_QUERY_KEY)
    for log, pin_column in (("search_queries", "image_url"), ("pin_queries", "pin_id")):
        feeds[log] = pending_queries(inputs[log], processed, pin_column).select(
            *USER_QUERY_KEY
        )
    return union_all(
        rows.select(F.lit(feed), "*").toDF("feed", "user_id", "source_id")
        for feed, rows in feeds.items()
    )


def sync_sink_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the item sync; the rows that reached each sink in turn, beside the run's totals.

    All of these numbers are observed on the run's own writes.
    """
    inputs = Inputs(spark, data_dir)
    news: list[SinkWriteEvent] = []
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    summary = _sync_items(
        inputs, Publisher(sinks, RUN_TIME, on_written=news.append)
    ).summary
    steps = [
        (
            step_no,
            sink,
            sum(one.n_rows for one in news if one.sink == sink),
            *astuple(summary),
        )
        for step_no, sink in enumerate(SINK_NAMES, 1)
    ]
    totals = "users_attempted long, users_succeeded long, rows_inserted long, success_rate double"
    return spark.createDataFrame(
        steps, f"step_no int, sink string, n_rows long, {totals}"
    )


def sync_hosted_store(
    spark: SparkSession,
    data_dir: str,
    store_lookup: Lookup,
    connect: WriterFactory,
    out_dir: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Run the item sync against a hosted vector store; each user's counts.

    Item vectors come from ``store_lookup`` and user vectors go to ``connect``. A vector that the
    store refuses gets no ledger or serving row, and holds back none of its user's other vectors.
    An outage on either side is waited out and loses nothing.
    """
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    publisher = Publisher(sinks, RUN_TIME, store=connect, retries=retries)
    vectors = make_vector_fetcher(store_lookup, retries)
    return sync_items(
        read_interaction_log(inputs), inputs["item_catalog"], vectors, publisher
    ).users


def sync_search_text_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    word_threshold: int = 3,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Embed the text of unprocessed searches and add the vectors to their users' collections."""
    inputs = Inputs(spark, data_dir)
    return _sync_texts(
        inputs, "search_queries", "image_url", out_dir, word_threshold, encoder
    )


def sync_pin_text_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    word_threshold: int = 3,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Embed the text of unprocessed pin queries and add the vectors to their users' collections."""
    inputs = Inputs(spark, data_dir)
    return _sync_texts(
        inputs, "pin_queries", "pin_id", out_dir, word_threshold, encoder
    )


def sync_image_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetcher: Fetcher | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Download and embed the photos of unserved items; one vector per user and listing."""
    inputs = Inputs(spark, data_dir)
    sinks = Sinks.copied(inputs, out_dir, *SINK_NAMES)
    publisher = Publisher(sinks, RUN_TIME)
    sync_item_photos(
        inputs["image_rows"],
        fetcher or table_fetcher(inputs["image_files"]),
        encoder or TokenTableEncoder(inputs["encoder_weights"]),
        publisher,
    )
    return published_items(sinks, publisher.delivered).select(
        *USER_ITEM_KEY, "point_id", "listing_id", "metadata.image_location", "embedding"
    )


def _assign_run_number(arrival: Column, run_times: Sequence[datetime]) -> Column:
    """A run sees the rows from before its time, and the first one those without a time."""
    missed = (
        F.when(arrival >= timestamp_ntz_lit(time), 1).otherwise(0) for time in run_times
    )
    return sum(missed, F.lit(1))


def _sync_items(inputs: Inputs, publisher: Publisher) -> ItemSyncResult:
    return sync_items(
        read_interaction_log(inputs),
        inputs["item_catalog"],
        inputs["item_vectors"],
        publisher,
    )


def _sync_texts(
    inputs: Inputs,
    log: str,
    pin_column: str,
    out_dir: str | None,
    word_threshold: int,
    encoder: Encoder | None,
) -> DataFrame:
    sinks = Sinks.copied(inputs, out_dir, "user_vectors", "ledger")
    encoder = encoder or TokenTableEncoder(inputs["encoder_weights"])
    publisher = Publisher(sinks, RUN_TIME)
    sync_query_texts(inputs[log], pin_column, word_threshold, encoder, publisher)
    return published_queries(sinks, publisher.delivered).select(
        *USER_QUERY_KEY, "point_id", "metadata.text", "embedding"
    )
