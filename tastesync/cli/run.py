"""Command that runs any registered job by name on a directory of input tables."""

import inspect
from argparse import Namespace
from datetime import datetime
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import SparkSession

from tastesync.cli import options
from tastesync.encoders.base import ModelLoader
from tastesync.loads.queries import ReadBack
from tastesync.registry import folder_jobs
from tastesync.sources.images import ImageValidator
from tastesync.sources.pacing import Fetch
from tastesync.sources.row_store import ConnectRows
from tastesync.sources.store_scan import ListingClientFactory
from tastesync.sources.vector_store import WriterFactory, VectorClientFactory, Lookup

_CLIENT_TYPES = (
    Lookup,
    WriterFactory,
    VectorClientFactory,
    ListingClientFactory,
    ConnectRows,
    Fetch,
)

# Job parameters annotated with these types are exposed as CLI options. Callables are passed as
# MODULE:FUNCTION.
_PARSERS = {
    bool: lambda text: text.lower() == "true",
    int: int,
    int | None: int,
    float: float,
    datetime: datetime.fromisoformat,
    str: str,
    str | None: str,
    **dict.fromkeys(
        (*_CLIENT_TYPES, ImageValidator, ModelLoader | None, ReadBack), resolve_name
    ),
}


def add_commands(subparsers: Any) -> None:
    parser = subparsers.add_parser(
        "run", help="Run a job by name; the inputs stay unchanged."
    )
    job_parsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job_fn in folder_jobs().items():
        job_parser = options.add_command(
            job_parsers, name, run_job, inspect.getdoc(job_fn)
        )
        job_parser.add_argument(
            "--data", metavar="DIR", required=True, help="holds TABLE.parquet"
        )
        job_parser.add_argument(
            "--result", metavar="DIR", help="write the result there, not show it"
        )
        _spark, _data_dir, *parameters = inspect.signature(job_fn).parameters.values()
        cli_parameters = [
            parameter for parameter in parameters if parameter.annotation in _PARSERS
        ]
        for parameter in cli_parameters:
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS[parameter.annotation],
                default=parameter.default,
                required=parameter.default is parameter.empty,
                help=(
                    None
                    if parameter.default is parameter.empty
                    else "default: %(default)s"
                ),
            )
        job_parser.set_defaults(
            job=job_fn, settable=[parameter.name for parameter in cli_parameters]
        )


def run_job(spark: SparkSession, arguments: Namespace) -> None:
    job_kwargs = {name: getattr(arguments, name) for name in arguments.settable}
    result = arguments.job(spark, arguments.data, **job_kwargs)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()
