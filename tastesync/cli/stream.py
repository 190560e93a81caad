"""Commands that run streaming jobs on log files in landing directories."""

from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from tastesync.cli import options
from tastesync.streaming.activity import CategoryActivity, TrendingItems
from tastesync.streaming.latest import (
    DistinctInteractions,
    LatestQueries,
    UserTastes,
    VectorWaits,
)
from tastesync.streaming.sync import ItemSync, PhotoSearchSync
from tastesync.streaming.visits import SaveAttribution, UserSessions

JOBS = {
    "sync-items": ItemSync,
    "sync-photo-searches": PhotoSearchSync,
    "vector-waits": VectorWaits,
    "distinct-interactions": DistinctInteractions,
    "latest-queries": LatestQueries,
    "user-tastes": UserTastes,
    "category-activity": CategoryActivity,
    "trending-items": TrendingItems,
    "user-sessions": UserSessions,
    "click-then-save": SaveAttribution,
}


def add_commands(subparsers: Any) -> None:
    parser = subparsers.add_parser(
        "stream", help="Run a streaming job on landing folders."
    )
    job_parsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_class in JOBS.items():
        job_parser = options.add_command(
            job_parsers, name, run_stream, job_class.__doc__
        )
        job_parser.set_defaults(job_class=job_class)
        job_parser.add_argument(
            "--state", metavar="DIR", required=True, help="its checkpoint and tables"
        )
        job_parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
        )
        options.add_input_options(job_parser)
        if job_class in (ItemSync, PhotoSearchSync):
            options.add_sink_options(job_parser)
        if job_class is PhotoSearchSync:
            options.add_fetcher_option(job_parser)
            options.add_model_options(job_parser)


def run_stream(spark: SparkSession, arguments: Namespace) -> None:
    inputs = options.build_inputs(spark, arguments)
    job_class = arguments.job_class
    dependencies = []
    if job_class in (ItemSync, PhotoSearchSync):
        dependencies.append(options.build_sinks(spark, arguments))
    if job_class is PhotoSearchSync:
        dependencies += [
            options.build_fetcher(inputs, arguments),
            options.build_encoder(inputs, arguments),
        ]
    job = job_class(inputs, arguments.state, *dependencies)

    streams = {name: inputs.stream(name) for name in job.streamed}
    job.start(streams, arguments.every).awaitTermination()
