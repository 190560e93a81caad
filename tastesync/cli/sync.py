"""CLI commands that publish to the sinks. Each prints its result as one line of JSON."""

import json
from argparse import ArgumentParser, Namespace
from dataclasses import asdict
from datetime import datetime
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastesync.cli import options
from tastesync.plans.interactions import CLICK, SAVE, union_interaction_logs
from tastesync.sources import schemas
from tastesync.sources.calls import RetryPolicy
from tastesync.sources.inputs import Inputs
from tastesync.sources.shards import ShardedVectors
from tastesync.sources.vector_store import make_vector_fetcher
from tastesync.sync import jobs
from tastesync.sync.delta import DeltaSync
from tastesync.sync.publisher import Publisher
from tastesync.sync.sinks import SINK_NAMES


def add_commands(commands: Any) -> None:
    items_parser = _add_sync_command(commands, "sync-items", sync_items)
    source_group = items_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--vector-shards",
        metavar="DIR",
        help="read item vectors from `maintain shard-vectors`",
    )
    source_group.add_argument(
        "--vector-lookup",
        metavar="MODULE:FUNCTION",
        type=resolve_name,
        help="get item vectors from FUNCTION(namespace, ids) instead of scanning item_vectors",
    )

    delta_parser = _add_sync_command(commands, "sync-delta", sync_delta)
    delta_parser.add_argument(
        "--run-no", type=int, required=True, help="from 1; repeat a failed one"
    )
    delta_parser.add_argument(
        "--shards", type=int, default=256, help="for the first run's new tables"
    )

    queries_parser = _add_sync_command(commands, "sync-queries", sync_queries)
    queries_parser.add_argument(
        "--log", required=True, choices=("search_queries", "pin_queries")
    )
    queries_parser.add_argument(
        "--pin-column", required=True, help="the log's column for the picture"
    )
    queries_parser.add_argument(
        "--word-threshold",
        type=int,
        default=3,
        help="embed only texts with more words than this",
    )
    options.add_model_options(queries_parser)

    photos_parser = _add_sync_command(commands, "sync-photos", sync_photos)
    options.add_fetcher_option(photos_parser)
    options.add_model_options(photos_parser)


def sync_items(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the vector of every newly clicked or saved item."""
    inputs = options.build_inputs(spark, arguments)
    log, catalog = _read_log_and_catalog(inputs)
    if arguments.vector_lookup:
        vectors = make_vector_fetcher(
            arguments.vector_lookup, _build_retry_policy(arguments)
        )
    elif arguments.vector_shards:
        shards = ShardedVectors(spark, arguments.vector_shards)
        if not shards.last_delivery():
            raise SystemExit(f"{arguments.vector_shards} holds no sharded vectors")
        vectors = shards.fetch
    else:
        vectors = inputs.source("item_vectors").read(
            spark, schemas.VECTOR_LISTINGS, keep_extra=True
        )
    run = jobs.sync_items(log, catalog, vectors, _build_publisher(spark, arguments))
    print(json.dumps(asdict(run.summary)))


def sync_delta(spark: SparkSession, arguments: Namespace) -> None:
    """Publish from incremental inputs and keep pending pairs on a waitlist."""
    inputs = options.build_inputs(spark, arguments)
    sync = DeltaSync(spark, f"{arguments.sinks.rstrip('/')}/waitlist", arguments.shards)
    publisher = _build_publisher(spark, arguments)
    delta_inputs = *_read_log_and_catalog(inputs), inputs["item_vectors"]
    changes = sync.run(arguments.run_no, *delta_inputs, publisher)
    print(json.dumps(dict(sorted(changes.groupBy("state").count().collect()))))


def sync_queries(spark: SparkSession, arguments: Namespace) -> None:
    """Embed and publish the text of unprocessed queries."""
    inputs = options.build_inputs(spark, arguments)
    schema = schemas.query_log_schema(arguments.pin_column)
    batch = jobs.sync_query_texts(
        inputs.source(arguments.log).read(spark, schema, keep_extra=True),
        arguments.pin_column,
        arguments.word_threshold,
        options.build_encoder(inputs, arguments),
        _build_publisher(spark, arguments),
    )
    print(json.dumps({"rows_inserted": batch.count()}))


def sync_photos(spark: SparkSession, arguments: Namespace) -> None:
    """Download, embed and publish the photos of items not yet in the serving table."""
    inputs = options.build_inputs(spark, arguments)
    batch = jobs.sync_item_photos(
        inputs["image_rows"],
        options.build_fetcher(inputs, arguments),
        options.build_encoder(inputs, arguments),
        _build_publisher(spark, arguments),
    )
    print(json.dumps({"rows_inserted": batch.count()}))


def _add_sync_command(
    commands: Any, name: str, command: options.Command
) -> ArgumentParser:
    parser = options.add_command(commands, name, command)
    options.add_input_options(parser)
    options.add_sink_options(parser)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time for the ledger; by default now",
    )
    parser.add_argument(
        "--stop-after",
        choices=SINK_NAMES,
        help="stop there; the next run finishes the batch",
    )
    parser.add_argument(
        "--vector-store",
        metavar="MODULE:FUNCTION",
        type=resolve_name,
        help="first upload the vectors through the writer that `with FUNCTION()` gives",
    )
    parser.add_argument(
        "--serving-client",
        metavar="MODULE:FUNCTION",
        type=resolve_name,
        help="if the serving table refuses a batch, offer its rows to `with FUNCTION()`",
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=RetryPolicy.attempts,
        help="tries of a call in an outage",
    )
    parser.add_argument(
        "--cool-down",
        type=float,
        default=RetryPolicy.cool_down,
        help="seconds before a last try",
    )
    return parser


def _read_log_and_catalog(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    log = union_interaction_logs(
        *(
            inputs.read(name, *schemas.USER_ITEM_KEY, "point_id")
            for name in (CLICK, SAVE)
        )
    )
    return log, inputs.read("item_catalog", "id", "category_type")


def _build_retry_policy(arguments: Namespace) -> RetryPolicy:
    return RetryPolicy(attempts=arguments.attempts, cool_down=arguments.cool_down)


def _build_publisher(spark: SparkSession, arguments: Namespace) -> Publisher:
    return Publisher(
        options.build_sinks(spark, arguments),
        arguments.run_time,
        arguments.stop_after,
        arguments.vector_store,
        arguments.serving_client,
        _build_retry_policy(arguments),
    )
