"""Shared CLI option groups and builders for the objects they configure."""

import math
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import SparkSession

from tastesync.encoders.base import Encoder, ModelEncoder
from tastesync.encoders.packing import Budgets
from tastesync.encoders.pretrained import create_pretrained_encoder
from tastesync.encoders.token_table import TokenTableEncoder
from tastesync.sources import schemas
from tastesync.sources.crawl import rate_limited_fetcher
from tastesync.sources.images import Fetcher, http_get, table_fetcher, web_fetcher
from tastesync.sources.inputs import Inputs, Source
from tastesync.sources.jdbc import HEX_BOUNDARIES, JdbcTable
from tastesync.sources.pacing import Politeness, RateLimit
from tastesync.sync.sinks import SINK_LAYOUTS, Sinks

Command = Callable[[SparkSession, Namespace], None]

PASSWORD_ENV_VAR = "TASTESYNC_JDBC_PASSWORD"


def add_command(
    subparsers: Any, name: str, command: Command, description: str = ""
) -> ArgumentParser:
    """Register a subcommand. ``description`` defaults to the docstring of ``command``."""
    description = description or command.__doc__
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(command=command)
    return parser


def add_input_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "inputs", f"TABLE is one of: {', '.join(schemas.INPUT_SCHEMAS)}"
    )
    group.add_argument("--data", metavar="DIR", help="a folder that holds TABLE.FORMAT")
    for flag, metavar, help_text in (
        ("--source", "TABLE=LOCATION", "the path or table name of one input"),
        (
            "--format",
            "TABLE=FORMAT",
            "parquet (default), orc, json, csv, jdbc, table, ...",
        ),
        ("--option", "TABLE.KEY=VALUE", "an option for Spark's reader"),
    ):
        group.add_argument(
            flag,
            metavar=metavar,
            type=_parse_table_setting,
            action="append",
            default=[],
            help=help_text,
        )


def build_inputs(spark: SparkSession, arguments: Namespace) -> Inputs:
    locations = dict(arguments.source)
    formats = dict(arguments.format)
    sources = {}
    for name in schemas.INPUT_SCHEMAS if arguments.data else locations:
        source_format = formats.get(name, "parquet")
        options = {
            key.removeprefix(f"{name}."): value
            for key, value in arguments.option
            if key.startswith(f"{name}.")
        }
        location = locations.get(name, f"{arguments.data}/{name}.{source_format}")
        sources[name] = Source(location, source_format, options)
    return Inputs(spark, None, sources)


def add_sink_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("sinks")
    group.add_argument(
        "--sinks", metavar="DIR", required=True, help="the folder of the sinks"
    )
    group.add_argument(
        "--key-buckets",
        type=int,
        metavar="N",
        help="index the keys of the ledger and the serving table in N buckets, to save shuffles",
    )
    group.add_argument(
        "--serving-jdbc",
        nargs=2,
        metavar=("URL", "TABLE"),
        help=f"keep the serving table in a database; the password comes from ${PASSWORD_ENV_VAR}",
    )
    group.add_argument(
        "--serving-option",
        metavar="KEY=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help="an option for Spark's JDBC source",
    )
    group.add_argument(
        "--serving-split-at",
        nargs="*",
        metavar="USER_ID",
        default=HEX_BOUNDARIES,
        help="the ascending ids at which reading the database is divided between tasks",
    )


def build_sinks(spark: SparkSession, arguments: Namespace) -> Sinks:
    sinks = replace(Sinks.at(spark, arguments.sinks), key_buckets=arguments.key_buckets)
    if not arguments.serving_jdbc:
        return sinks
    options = dict(arguments.serving_option)
    if password := os.environ.get(PASSWORD_ENV_VAR):
        options["password"] = password
    serving = JdbcTable(
        spark,
        *arguments.serving_jdbc,
        *SINK_LAYOUTS["serving"],
        options,
        arguments.serving_split_at,
    )
    return replace(sinks, serving=serving)


def add_model_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("model", "by default, the table encoder_weights")
    exclusive_group = group.add_mutually_exclusive_group()
    exclusive_group.add_argument(
        "--model", metavar="LOCATION", help="a pretrained text-and-image model"
    )
    exclusive_group.add_argument(
        "--model-factory",
        metavar="MODULE:FUNCTION",
        type=resolve_name,
        help="a function that loads your own model",
    )
    group.add_argument(
        "--trust-remote-code",
        action="store_true",
        help="let the pretrained model run its code",
    )
    for modality, unit in (("text", "words"), ("image", "pixels or compressed bytes")):
        default = getattr(Budgets, f"{modality}s")
        help_text = f"the most {unit} in one padded batch of a model"
        group.add_argument(
            f"--{modality}-budget", type=int, default=default, help=help_text
        )


def build_encoder(inputs: Inputs, arguments: Namespace) -> Encoder:
    budgets = Budgets(arguments.text_budget, arguments.image_budget)
    if arguments.model:
        return create_pretrained_encoder(
            arguments.model, budgets, arguments.trust_remote_code
        )
    if arguments.model_factory:
        return ModelEncoder(arguments.model_factory, budgets)
    return TokenTableEncoder(inputs["encoder_weights"])


def add_fetcher_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fetcher",
        default="web",
        metavar="web|table|MODULE:FUNCTION",
        help="download images (default), read them from image_files, or call FUNCTION(url)",
    )
    parser.add_argument(
        "--max-image-bytes",
        type=int,
        help="reject larger downloads as too_large; default: none",
    )
    parser.add_argument(
        "--host-rate",
        type=float,
        default=RateLimit().per_second,
        help="the most requests a second to one host, with retries; 0 for no limit and no retries",
    )


def build_fetcher(inputs: Inputs, arguments: Namespace) -> Fetcher:
    if arguments.fetcher == "table":
        return table_fetcher(inputs["image_files"])
    if arguments.fetcher == "web":
        fetch = partial(http_get, max_bytes=arguments.max_image_bytes)
    else:
        fetch = resolve_name(arguments.fetcher)
    if not arguments.host_rate:
        return web_fetcher(fetch)
    return rate_limited_fetcher(
        fetch,
        Politeness(RateLimit(arguments.host_rate, math.ceil(arguments.host_rate))),
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_table_setting(text: str) -> tuple[str, str]:
    key, value = _parse_key_value(text)
    if key.partition(".")[0] not in schemas.INPUT_SCHEMAS:
        raise ArgumentTypeError(f"{key!r} does not name an input table")
    return key, value
