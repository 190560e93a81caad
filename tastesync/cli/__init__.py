"""CLI entry point. Run with ``python -m tastesync COMMAND`` or through ``spark-submit``."""

import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

import tastesync
from tastesync.cli import maintain, run, stream, sync
from tastesync.session import build_session
from tastesync.sync.publisher import PublishingStopped


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tastesync", description=tastesync.__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (sync, maintain, stream, run):
        module.add_commands(subparsers)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastesync").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        arguments.command(spark, arguments)
    except PublishingStopped as exc:
        print(json.dumps({"stopped": str(exc)}))
